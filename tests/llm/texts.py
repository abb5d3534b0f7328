"""Synthetic test data: pseudo-language text and edge-case strings."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from tests.frames import frame

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "en": "th the ing and er sh wh ly ou ea ed on at st re in ble nd or es".split(),
    "de": "sch ung ein ich der ge ver keit zu au pf tz ü ß en er be ie st ä".split(),
    "fr": "eau que le les oi é è ç ment aux eux ou ai tre en re on an ê ier".split(),
    "es": "ción os as ñ ado ll rr que ó í la do ez ja mente ra co ta es ga".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n \t\r\x0b\x0c",
    "word",
    "Two Words",
    "It's  they'll   I'M \n\n trailing  ",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext|><|endoftext|>",
    "é ́ İSTANBUL ΟΔΟΣ ǅ ß ﬁ",
    "no\xa0break \xa0 and  wide　 \x85 \x1c\x1f  ​ space \n",
    "日本語のテキストには空白がありません。" * 40,
    "🙂🙂 👩‍👩‍👧 \x00\x01 �",
    "1234567890 3.14 ½ ²  $$$ #|<>&*%",
    "a" * 2001,
    "ab" * 9000,
    " " * 3000 + "x",
]


def make_text(seed: int, n_words: int = 120, lang: str = "en") -> str:
    """Generate lines of random words from the language's syllables."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ".\n"], [20, 2, 1])[0] for word in words
    ).strip()


def make_documents_df(
    spark: SparkSession, texts: list[str | None], lang: str = "en"
) -> DataFrame:
    """Build a three-partition documents DataFrame, using each text's index as its doc_id."""
    rows = [(doc_id, text, lang, "web") for doc_id, text in enumerate(texts)]
    return frame(spark, DOCUMENTS_SCHEMA, rows).repartition(3)
