"""Small document tables with odd rows, made up for the tests."""

from pyspark.sql import DataFrame, SparkSession

PROSE = "the cat sat on the mat and the dog ran to the old house by the sea in the rain"
ODD_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "word",
    "two words",
    "  leading and trailing  ",
    "tabs\tand\x0bother\r\nspace",
    "Ünïcödé ΣΟΦΌΣ İstanbul   no-break   em",
    "it's we'll 12345 a1b2 !!! ### $$$ <|endoftext|> tail",
    PROSE,
    PROSE,
    PROSE + "\n" + PROSE + "\n\n" + PROSE,
    "long " * 3000,
    "日本語のテキスト と emoji 🙂🙂 fin.",
]


def odd_documents(spark: SparkSession) -> DataFrame:
    """A row per odd text, a NULL in every column, a repeated row and clashing column names."""
    rows = [(i, t, None if i % 4 == 0 else f"src{i % 3}", i, "x") for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame([*rows, rows[-1]], "doc_id long, text string, source string, shard int, _key string")


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
