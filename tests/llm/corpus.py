"""Small synthetic corpora for tests."""

import random

from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": "th er on an re he in ed nd ha ing ly wh sh".split(),
    "de": "sch ein ung ver ge ch keit lich ä ü tz pf ach ß".split(),
    "fr": "eau ou ai é è ment que tre oi eux elle ç ier aux".split(),
    "ru": "ст но то на ен ов ни ра во ко ый щи".split(),
}
# Names that the operators use for output and intermediate columns.
CONFLICTING_COLUMNS = "score lang_pred n_tokens ids decoded spans redacted fingerprint leader row_key count hit_words a.b".split()


def generate_text(seed, n_words=60, lang="en"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


LONG_TEXT = generate_text("long", 30_000)
# Null, empty, blank and very long texts, one very long word, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (900, None),
    (901, ""),
    (902, " \t\r\n\x0b\x0c "),
    (903, LONG_TEXT),
    (904, "ab" * 10_000),
    (905, "Ünï 中文 😀 \x00 a\u00a0b"),
    (906, "one row, twice"),
    (906, "one row, twice"),
    (906, "the same id with another text"),
    (None, "a row without an id"),
    (-7, "12 34 !?"),
]


def documents(spark, rows, add_conflicting_columns=True):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, with optional conflicting columns."""
    padded_rows = [
        (row[0], row[1], (*row, None)[2], None, row[1] and len(row[1]) or None)
        for row in rows
    ]
    df = spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(2)
    return (
        df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})
        if add_conflicting_columns
        else df
    )


def sorted_tuples(rows):
    return sorted(map(tuple, rows), key=repr)
