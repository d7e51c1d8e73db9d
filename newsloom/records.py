"""Article record schema. Each stage keeps the previous stage's fields and adds its own."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

RAW_FIELDS = ("title", "date", "image", "content", "url", "source")
PROCESSED_FIELDS = (*RAW_FIELDS, "word_count", "processed")
LABEL_FIELDS = ("topic", "geolocations", "entities")
ANALYZED_FIELDS = (*PROCESSED_FIELDS, *LABEL_FIELDS)

ANALYZED_SCHEMA = StructType(
    [
        *(StructField(name, StringType()) for name in RAW_FIELDS),
        StructField("word_count", IntegerType()),
        StructField("processed", BooleanType()),
        StructField("topic", StringType()),
        StructField("geolocations", ArrayType(StringType())),
        StructField("entities", ArrayType(StringType())),
    ]
)

# Default values used to fill nulls during cleaning.
PLACEHOLDERS = {"title": "Untitled", "content": "No Content", "source": "Unknown"}

# These content values are shared by many unrelated articles, so they cannot identify an article.
BLANK_CONTENTS = ("", PLACEHOLDERS["content"])

# Maps each kind of name to its array column.
NAME_COLUMNS = {"place": "geolocations", "entity": "entities"}

# The standard topic labels: politics, economy, technology, science, health, culture, sport and lifestyle.
STANDARD_TOPICS = (
    "السياسة والحكم",
    "الاقتصاد والأعمال",
    "التكنولوجيا والابتكار",
    "العلوم والبيئة",
    "الصحة والطب",
    "الثقافة والمجتمع",
    "الرياضة",
    "أنماط الحياة والرفاهية",
)
OTHER_TOPIC = "other"
UNCLASSIFIED = "unclassified"
