"""Generate a small synthetic version of every input table, covering the edge cases its data contract allows.

Values are sampled from short lists, so ties, duplicates and boundary cases are common. Sampling is skewed: the first
value of each list fills about a third of the rows. Some texts, JSON documents and messages are deliberately corrupted.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path
from typing import Any

from tests.support import plain_avro
from tests.support.frames import add_input_file, at
from tests.support.replies import (
    make_model_call_row,
    reply,
    make_tool_calls_reply,
    make_tool_call,
)

SOURCES = ["wire", "Wire", " wire", "", "صحيفة", "daily", "press"]
LABELS = [
    (7, "الرياضة", "Sport"),
    (2, "الاقتصاد والأعمال", "Economy"),
    (-1, "عام", "sport"),
    (9, "other", "?"),
    (11, "الرياضة", "Games"),
]
TOPICS = [*(topic for _, topic, _ in LABELS), "SPORT", " الاقتصاد والاعمال", "", "غيره"]
WORDS = (
    "كرة كُرة كـرة سوق أحمد احمد علي وادي النيل بوادي Goal NEW york ٣ ـ 😀 é".split()
)
NAMES = [
    "أحمد",
    "احمد",
    "أحمد علي",
    "وادي النيل",
    "New York",
    "new  york ",
    "😀",
    "�",
    "ﻻ",
    "𝒳",
    "b",
    "c",
    "d",
    "",
    "--",
]
URLS = [
    "https://a.example/1",
    "",
    "HTTPS://A.example/1/?utm_x=1&&#top",
    "https://a.example/1?b=%c3%a9&utm_=2&A=%zz%4",
    "http://A%2f.example//",
    "http://a.example?x=/&y=?",
    "https://a.example/%d8%a7\n/",
    "https://a.example/%D8%A7\n",
    "ftp://a.example/1",
    *(f"https://b.example/{index}" for index in range(40)),
]
DATES = [
    "2025-02-03T00:00:00Z",
    "2025-02-03T03:15:00+03:30",
    "2025-02-04T10:15:00-00:30",
    "2025-02-30T10:15:00Z",
    "Fri, 03 Feb 2025 05:45:00 GMT",
    "Mon, 03 Feb 2025 00:10:00 -0500",
    "1738540800",
    "١٧٣٨٥٤٠٨٠٠",
    "٥/٢/٢٠٢٥",
    "29/2/2025",
    "2024-02-29",
    "2025-02-05\n",
    "أمس",
    "",
]
BAD_PAYLOADS = [
    None,
    "",
    "<html>",
    "null",
    "{}",
    "[]",
    '{"results": null}',
    '{"results": []}',
    '{"a": 1}',
    '[{"title": "cut',
    "7",
]
BAD_REPLIES = [
    None,
    "```json\n{}\n```",
    make_tool_calls_reply(),
    make_tool_calls_reply(make_tool_call("{")),
    reply(entities=[1]),
    reply(geolocations=[None]),
]


def write_tables(data_dir: Path, seed: int) -> str:
    for table_name, rows in _Generator(seed).tables().items():
        add_input_file(data_dir, table_name, rows[::2])
        add_input_file(data_dir, table_name, rows[1::2])
    return str(data_dir)


class _Generator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        # The 6000-code-point limit falls inside the second-to-last word of the long texts.
        long_prefix = "😀" * 5990 + " وادي النيل "
        self.contents = [
            self.text(),
            "",
            "No Content",
            long_prefix + "كرة",
            long_prefix + "سوق",
            *(self.text() for _ in range(60)),
        ]

    def tables(self) -> dict[str, list[dict]]:
        raw_articles = [self.landed_article(article_id) for article_id in self.ids(120)]
        return {
            "feed_manifest": [
                {"source": source} for source in [*SOURCES[:-1], "silent"]
            ],
            "fetch_attempts": self.with_copies(
                [row for poll_id in self.ids(90) for row in self.attempts(poll_id)]
            ),
            "feed_responses": [self.response(poll_id) for poll_id in self.ids(60)],
            "raw_articles": raw_articles,
            "topic_messages": self.messages(),
            "schema_versions": [
                *plain_avro.SCHEMA_VERSIONS,
                plain_avro.PROCESSED_SCHEMA_V1 | {"version_no": 3},
                plain_avro.make_schema_version("news_raw", 0, 4, {"type": "string"}),
            ],
            "consumer_offsets": self.with_copies([self.commit() for _ in range(40)]),
            "model_responses": self.with_copies(self.calls(raw_articles)),
            "warehouse_articles": [
                self.loaded_article(article_id) for article_id in self.ids(300)
            ],
            "topic_labels": [
                dict(zip(("topic_id", "topic", "gloss"), label, strict=True))
                for label in LABELS
            ],
            "topic_terms": [
                {"topic_id": self.random.choice([7, 2, -1, 99]), "term": term}
                for term in [*WORDS, *WORDS[:5], " goal ", "new york", "", None]
            ],
            "name_terms": [
                {
                    "term": term,
                    "kind": self.pick(["place", "entity", "entity"]),
                    "full_name": self.random.choice(NAMES),
                }
                for term in [
                    *NAMES[:6],
                    *NAMES[2:4],
                    "علي",
                    "النيل",
                    "وادي",
                    "كرة كرة كرة",
                    "--",
                    None,
                ]
            ],
        }

    def pick(self, values: Sequence) -> Any:
        return values[0] if self.random.random() < 0.3 else self.random.choice(values)

    def ids(self, count: int) -> list[int]:
        return self.random.sample(
            [*range(-count, count), *range(2**63 - count, 2**63)], count
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + [self.pick(rows) for _ in rows[::3]]

    def instant(self) -> datetime:
        minutes = self.pick([0, 30, 360, 720, 1080])
        micros = self.pick([0, 0, 1, -1])
        return at(
            days=self.pick([9, 0, 1, 2, 7, 8, 10]), minutes=minutes, microseconds=micros
        )

    def text(self) -> str:
        separators = [" ", "  ", "\n", "، ", '" ', "\\"]
        return "".join(
            self.pick(WORDS) + self.pick(separators)
            for _ in range(self.random.randint(1, 14))
        ).strip(" ")

    def names(self) -> list[str]:
        if self.random.random() < 0.06:
            return [
                f"name {index}"
                for index in self.random.sample(range(48), self.random.randint(30, 46))
            ]
        rare_names = [
            f"rare {self.random.randrange(60)}"
            for _ in range(self.random.randint(0, 2))
        ]
        return [self.pick(NAMES) for _ in range(self.random.randint(0, 5))] + rare_names

    def fields(self) -> dict:
        return {
            "title": self.pick(["title", "Untitled", 'a "quoted" \\ title']),
            "date": self.pick(DATES),
            "image": self.pick(["", "", "image"]),
            "content": self.pick(self.contents),
            "url": self.pick(URLS),
            "source": self.pick(SOURCES),
        }

    def labelled_fields(self) -> dict:
        fields = self.fields()
        word_count = self.pick([fields["content"].count(" ") + 1, 1, -3, 2**31 - 1])
        labels = {
            "topic": self.pick(TOPICS),
            "geolocations": self.names()[:2],
            "entities": self.names(),
        }
        return (
            fields
            | {"word_count": word_count, "processed": self.pick([True, False])}
            | labels
        )

    def landed_article(self, article_id: int) -> dict:
        def maybe_corrupt(value: str) -> str | None:
            return self.random.choices(
                [value, None, f"  {value} ", f"\t{value}\xa0", " "], [15, 1, 3, 1, 1]
            )[0]

        fields = {name: maybe_corrupt(value) for name, value in self.fields().items()}
        return {"article_id": article_id, "ingest_ts": self.instant()} | fields

    def loaded_article(self, article_id: int) -> dict:
        fields = self.labelled_fields()
        chained_keys = {
            "url": f"https://c.example/{article_id // 2}",
            "content": f"text {(article_id + 1) // 2}",
        }
        overrides = self.pick(
            [
                {},
                {},
                chained_keys,
                chained_keys,
                {"entities": None},
                {"entities": [None, *fields["entities"]]},
            ]
        )
        return (
            {"article_id": article_id, "ingest_ts": self.instant()} | fields | overrides
        )

    def attempts(self, poll_id: int) -> list[dict]:
        return [
            {
                "poll_id": poll_id,
                "attempt_no": attempt_no,
                "source": self.pick(SOURCES),
                "started_at": self.instant(),
                "http_status": self.pick([500, None, 200, 399, 400, 429]),
                "elapsed_ms": self.pick([5, None, 0, 2**31 - 1]),
            }
            for attempt_no in self.random.sample(range(1, 8), self.random.randint(1, 5))
        ]

    def item(self) -> Any:
        aliases = {
            "title": ["title", "headline", "Title"],
            "date": ["date", "pubDate"],
            "image": ["image", "imageUrl"],
        }
        item = {
            self.pick(aliases.get(name, [name])): value
            for name, value in self.fields().items()
        }
        if self.random.random() < 0.3:
            key = self.random.choice(
                ["title", "headline", "date", "pubDate", "imageUrl", "url", 'odd "key"']
            )
            item[key] = self.random.choice(
                [None, None, 5, 1.5, False, " padded ", ["a", {"z": None, "a": '"'}]]
            )
        return self.random.choices(
            [item, None, 3, [item], json.dumps(item)], [30, 1, 1, 1, 1]
        )[0]

    def response(self, poll_id: int) -> dict:
        items = [self.item() for _ in range(self.random.choice([1, 3, 5, 30, 36]))]
        document = self.random.choice([items, {"count": 1, "results": items}])
        payload = json.dumps(
            document,
            ensure_ascii=self.random.random() < 0.5,
            indent=self.random.choice([None, 1]),
        )
        payload = (
            self.random.choice(BAD_PAYLOADS)
            if self.random.random() < 0.35
            else f"\n {payload} "
        )
        return {
            "poll_id": poll_id,
            "source": self.pick(SOURCES),
            "fetched_at": self.instant(),
            "payload": payload,
        }

    def calls(self, raw_articles: list[dict]) -> list[dict]:
        calls = []
        for call_id in self.ids(240):
            article = self.random.choice(raw_articles)
            prompt = self.random.choice(
                [article["content"] or "", self.pick(self.contents)]
            ).strip(" ")[:6000]
            valid_reply = reply(self.pick(TOPICS), self.names()[:2], self.names())
            delay = timedelta(
                microseconds=self.pick([1999, -1, 0, 1_800_000_000, 1_800_000_001])
            )
            usage = {
                name: self.pick([999, 1000, None, 2**31 - 1])
                for name in ("prompt_tokens", "completion_tokens")
            }
            metadata = {
                "model_name": self.pick(["small", "Small"]),
                "http_status": self.pick([200, 429, None]),
            } | usage
            response = (
                valid_reply if self.random.random() < 0.8 else self.pick(BAD_REPLIES)
            )
            calls.append(
                make_model_call_row(
                    prompt,
                    response,
                    call_id=call_id,
                    called_at=article["ingest_ts"] + delay,
                    **metadata,
                )
            )
        return calls

    def messages(self) -> list[dict]:
        rows, next_offsets = [], {}
        for _ in range(500):
            row = plain_avro.message(
                self.random.choice(plain_avro.SCHEMA_VERSIONS), **self.labelled_fields()
            )
            value = (
                self.damaged(row["msg_value"])
                if self.random.random() < 0.15
                else row["msg_value"]
            )
            topic = (
                row["topic_name"]
                if self.random.random() < 0.95
                else self.random.choice(["news_raw", "elsewhere"])
            )
            partition = self.pick([0, 0, 1, 7])
            offset = next_offsets.get(
                (topic, partition), self.random.choice([-5, 50, 2**33 - 20])
            )
            next_offsets[topic, partition] = offset + self.random.choice(
                [1, 1, 1, 1, 2, 64]
            )
            position = {
                "topic_name": topic,
                "partition_no": partition,
                "msg_offset": offset,
            }
            rows.append(position | {"msg_ts": self.instant(), "msg_value": value})
        return rows

    def damaged(self, value: bytes) -> bytes | None:
        wrong_length = [None, value[:4], value[:5], value[:-1], value + b"\0"]
        wrong_bytes = [
            b"{" + value[1:],
            b"\0\0\0\0\4" + value[5:],
            value[:6] + b"\xff" + value[7:],
        ]
        return self.random.choice(wrong_length + wrong_bytes)

    def commit(self) -> dict:
        return {
            "group_name": self.pick(["group_1", "Group_1"]),
            "topic_name": self.pick(["news_processed", "news_raw", "retired"]),
            "partition_no": self.pick([0, 1, 5]),
            "next_offset": self.random.choice([0, 51, 60, 200, 2**33, 2**34]),
            "committed_at": at(minutes=self.random.randrange(3)),
        }
