"""Parse publication timestamps from the free-text dates in feeds."""

from pyspark.sql import DataFrame

from newsloom.functions.evaluation import once, with_sequential_columns
from newsloom.functions.times import DAY, HOUR, MINUTE

ARABIC_INDIC_DIGITS = "٠١٢٣٤٥٦٧٨٩"
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)
FORMATS_WITH_TIME = ("iso", "rfc", "epoch")

_HOURS = r"([01]\d|2[0-3])"
_SIXTIETHS = r"([0-5]\d)"
_TIME_PATTERN = f"{_HOURS}:{_SIXTIETHS}:{_SIXTIETHS}"

# Each format's regex, and how its groups map to year, month, day, hour, minute, second, zone hours and zone minutes.
_DATE_FORMATS = {
    "dmy": (r"(\d\d?)/(\d\d?)/(\d{4})", "$3,$2,$1,0,0,0,0,0"),
    "ymd": (r"(\d{4})-(\d\d)-(\d\d)", "$1,$2,$3,0,0,0,0,0"),
    "epoch": (r"(\d{10})", "1970,1,1,0,0,$1,0,0"),
    "iso": (
        rf"(\d{{4}})-(\d\d)-(\d\d)T{_TIME_PATTERN}(?:Z|([+-]){_HOURS}:{_SIXTIETHS})",
        "$1,$2,$3,$4,$5,$6,$7$8,$7$9",
    ),
    "rfc": (
        rf"(?:{'|'.join(WEEKDAYS)}), (\d\d) ({'|'.join(MONTHS)}) (\d{{4}}) {_TIME_PATTERN} (?:GMT|([+-]){_HOURS}{_SIXTIETHS})",
        "$3,$2,$1,$4,$5,$6,$7$8,$7$9",
    ),
}


def with_published_at(articles: DataFrame) -> DataFrame:
    """Parse ``date``, adding its detected format as ``date_form`` and its timestamp as ``published_at``.

    The formats are ``dmy`` (5/2/2025), ``ymd`` (2025-02-05), ``iso``, ``rfc`` (as in email headers) and ``epoch``
    (ten digits); formats without a time default to midnight UTC. The whole string must match. Anything else,
    including an invalid calendar date, is ``unparsed`` or ``empty`` and gets a null timestamp.
    """
    cases = " ".join(
        rf"WHEN _text RLIKE r'\A{pattern}\z' THEN regexp_replace(_text, r'{pattern}', '{replacement},{format_name}')"
        for format_name, (pattern, replacement) in _DATE_FORMATS.items()
    )
    year, month, day, *time_parts, format_name = (
        f"_parts[{index}]" for index in range(9)
    )
    hour, minute, second, zone_hours, zone_minutes = (
        f"bigint(if({part} = '', '0', {part}))" for part in time_parts
    )
    month_number = f"coalesce(string(nullif(find_in_set({month}, '{','.join(MONTHS)}'), 0)), {month})"
    days = f"unix_date(try_cast(nullif({year}, '0000') || '-' || {month_number} || '-' || {day} AS date))"
    seconds = f"({hour} - {zone_hours}) * {HOUR} + ({minute} - {zone_minutes}) * {MINUTE} + {second}"

    normalized = with_sequential_columns(
        articles, _text=f"translate(date, '{ARABIC_INDIC_DIGITS}', '0123456789')"
    )
    return with_sequential_columns(
        normalized.withColumn("_parts", once(f"split(CASE {cases} END, ',')")),
        published_at=f"timestamp_seconds(bigint({days}) * {DAY} + {seconds})",
        date_form=f"CASE WHEN published_at IS NOT NULL THEN {format_name} WHEN date = '' THEN 'empty' ELSE 'unparsed' END",
    ).select(*articles.columns, "date_form", "published_at")
