"""Byte-level BPE encoding and decoding of a corpus, using a vocabulary file in the ``tokenizers`` library format.

Each task splits a slice of texts into words, encodes each distinct word once (see ``bpe_words``), and reassembles the
ids in text order. No shuffle is needed: the vocabulary's size is fixed by its file, and it ships in the task closure.
"""

import json
import os
import re
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from newsloom.llm import batches
from newsloom.llm.bpe_words import MergeTable, Trie, encode_words
from newsloom.llm.columns import sanitized_text

DEFAULT_VOCABULARY_FILE = "byte_bpe_50k.json"
# Suffixes that the byte-level pre-tokenizer keeps attached to the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
# Larger slices deduplicate more words before encoding, but a slice needs 25 times its size in memory.
_SLICE_BYTES = 2 << 20


class Vocabulary:
    """A byte-level BPE tokenizer without normaliser or prefix space. Truncation and padding are not applied."""

    def __init__(self, config: dict) -> None:
        _require_byte_level(config)
        model = config["model"]
        char_to_byte = _byte_alphabet()
        ids = model["vocab"]
        added = {token["content"]: token["id"] for token in config["added_tokens"]}
        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token))
            for token, idx in ids.items()
            if token not in added
        }
        id_to_bytes |= {idx: token.encode() for token, idx in added.items()}
        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        rules = np.array(
            [(ids[left], ids[right], ids[left + right]) for left, right in pairs],
            np.int64,
        )
        byte_ids = np.array(
            [ids[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
        )
        self.spellings = pa.array(
            [id_to_bytes.get(idx, b"") for idx in range(max(id_to_bytes) + 1)],
            pa.binary(),
        )
        self.merges = MergeTable(rules.reshape(-1, 3), byte_ids, len(self.spellings))
        self.trie = Trie(
            {id_to_bytes[idx]: idx for idx in [*self._self_encoding(), *added.values()]}
        )
        self.kinds = _character_classes()
        self.added = re.compile(
            "|".join(map(re.escape, sorted(added, key=len, reverse=True))) or "(?!)"
        )

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a tokenizer file, defaulting to :data:`DEFAULT_VOCABULARY_FILE` in ``$TOKENIZER_DIR``."""
        file = (
            Path(path)
            if path
            else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY_FILE)
        )
        return cls(json.loads(file.read_text(encoding="utf-8")))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode ``texts`` and return the flattened token ids with per-text offsets."""
        data, offsets = batches.flatten_bytes(texts)
        word_offsets = batches.lengths_to_offsets(
            np.concatenate(
                [self._word_lengths(chunk) for chunk in batches.iter_slices(texts)]
            )
        )
        words = pc.dictionary_encode(batches.as_binaries(data, word_offsets))
        ids, id_offsets = encode_words(
            *batches.flatten_bytes(words.dictionary), self.trie, self.merges
        )
        ids, id_offsets = batches.flatten_lists(
            batches.as_lists(ids.astype("<i4"), id_offsets).take(words.indices)
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def decode(self, ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Decode each row's token ids to bytes, skipping out-of-vocabulary ids."""
        known_ids = pa.array(ids, mask=(ids < 0) | (ids >= len(self.spellings)))
        data, token_offsets = batches.flatten_bytes(
            self.spellings.take(known_ids).fill_null(b"")
        )
        return batches.as_binaries(data, token_offsets[offsets])

    def _self_encoding(self) -> list[int]:
        """Return the ids of tokens whose bytes merge back into the same token. Only these are valid candidates."""
        data, offsets = batches.flatten_bytes(self.spellings)
        ids = np.flatnonzero(np.diff(offsets))
        token_at = np.empty(len(data), np.int64)
        self.merges.apply(data, offsets[ids], offsets[ids + 1], token_at)
        return ids[token_at[offsets[ids]] == ids].tolist()

    def _word_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each word's byte length. An added token counts as one word, with a text boundary on either side."""
        codepoints, offsets = batches.code_points(texts)
        added_spans = [
            (offset + match.start(), offset + match.end())
            for offset, text in zip(offsets.tolist(), texts.to_pylist(), strict=False)
            for match in self.added.finditer(text)
        ]
        starts, ends = np.array(added_spans, np.int64).reshape(-1, 2).T
        is_word_start = _word_starts(
            codepoints,
            self.kinds.take(codepoints),
            np.concatenate([offsets, starts, ends]),
        )
        is_word_start[batches.ranges(starts + 1, ends - starts - 1)] = False
        data = batches.flatten_bytes(texts)[0]
        lead_bytes = np.flatnonzero(data & 0xC0 != 0x80)
        return np.diff(lead_bytes[np.flatnonzero(is_word_start)], append=len(data))


def with_token_ids(
    docs: DataFrame, vocabulary: Vocabulary, packed: bool = False, decode: bool = False
) -> DataFrame:
    """Tokenise each full text and add ``token_ids`` and ``n_tokens``. Null or empty text produces no tokens.

    Ids are returned as an array or, with ``packed``, as little-endian int32 bytes (the training shard format). Special
    tokens are never inserted, but are encoded if they appear literally in the text. ``decode`` also adds the
    round-tripped text as ``decoded``, avoiding the second Python UDF call that :func:`with_decoded_text` would need.
    """

    def encode_batch(texts: pa.Array) -> list:
        ids, offsets = vocabulary.encode(texts)
        encoded = [
            (batches.as_binaries if packed else batches.as_lists)(ids, offsets),
            np.diff(offsets),
        ]
        return [*encoded, vocabulary.decode(ids, offsets)] if decode else encoded

    schema = (
        f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
        + ", decoded string" * decode
    )
    return batches.with_computed_columns(
        docs, sanitized_text(), encode_batch, schema, _SLICE_BYTES
    )


def with_decoded_text(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` (array or packed binary) into a ``decoded`` column, keeping special tokens.

    Null and unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    packed = df.schema["token_ids"].dataType == BinaryType()
    if packed:
        non_null_ids = F.coalesce("token_ids", F.lit(b""))
    else:
        non_null_ids = F.coalesce(
            F.array_compact("token_ids").cast("array<int>"), F.array()
        )

    def decode(id_rows: pa.Array) -> tuple[pa.Array]:
        if not packed:
            return (vocabulary.decode(*batches.flatten_lists(id_rows)),)
        data, offsets = batches.flatten_bytes(id_rows)
        return (vocabulary.decode(data.view("<i4"), offsets // 4),)

    decoded_df = batches.with_computed_columns(
        df, non_null_ids, decode, "decoded binary"
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _word_starts(
    codepoints: np.ndarray, char_classes: np.ndarray, text_boundaries: np.ndarray
) -> np.ndarray:
    """Return a mask of the positions where the byte-level pre-tokenizer starts a word.

    A word is a contraction; a run of letters, numbers or other symbols with at most one leading space; or a run of
    whitespace, excluding its last character if another word follows.
    """
    is_space = char_classes == _SPACE
    is_boundary = np.zeros(len(codepoints) + 1, bool)
    is_boundary[text_boundaries] = True
    is_word_start = is_boundary.copy()
    is_word_start[1:-1] |= (char_classes[1:] != char_classes[:-1]) & (
        codepoints[:-1] != ord(" ")
    )
    is_word_start[:-2] |= is_space[:-1] & ~is_space[1:] & ~is_boundary[1:-1]
    apostrophes = np.flatnonzero(is_word_start[:-1] & (codepoints == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, char in enumerate(suffix, 1):
            matches = matches[~is_boundary[matches + offset]]
            matches = matches[codepoints[matches + offset] == ord(char)]
        is_word_start[matches + 1], is_word_start[matches + 1 + len(suffix)] = (
            False,
            True,
        )
    return is_word_start[:-1]


def _character_classes() -> np.ndarray:
    """Return the character class of every code point, using Arrow's Unicode tables, which are newer than Python's."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = pa.array(list(codepoints.tobytes().decode("utf-32-le", "replace")))
    predicates = (pc.utf8_is_alpha, pc.utf8_is_numeric, pc.utf8_is_space)
    masks = [
        predicate(characters).to_numpy(zero_copy_only=False) for predicate in predicates
    ]
    char_classes = np.select(masks, [_LETTER, _NUMBER, _SPACE], _OTHER).astype(np.uint8)
    # Arrow treats the four information separators as whitespace; Unicode does not.
    char_classes[0x1C:0x20] = _OTHER
    return char_classes


def _byte_alphabet() -> dict[str, int]:
    """Map vocabulary characters to bytes. Visible Latin-1 maps to itself; other bytes use characters from U+0100 up."""
    visible = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(visible))
    return {chr(byte): byte for byte in visible} | {
        chr(256 + i): byte for i, byte in enumerate(remapped)
    }


def _require_byte_level(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    if (
        (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or config.get("normalizer")
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")
