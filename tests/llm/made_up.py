"""Small test corpora. All text is synthetic."""

import random
from collections import Counter

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "id_key",
        "text_key",
        "target",
        "words",
        "word",
        "shard",
        "spans",
        "start",
        "turn",
        "size",
    ),
    *(
        "n_words",
        "kept",
        "n_tokens",
        "rate",
        "ids",
        "digest",
        "licence",
        "host",
        "domain",
        "odd.name",
    ),
    *(
        "score",
        "rank",
        "weight",
        "row_no",
        "slice",
        "runs",
        "collapsed",
        "period",
        "offset",
        "piece",
    ),
)


def generate_text(seed, n_words, syllables="ta re mi lo su ken dor vi ña zé"):
    rng, syllables = random.Random(seed), syllables.split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def replace_random_words(text, seed, n_edits):
    """Replace random words in the text, drawing from a small vocabulary so that edits recur."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(
            ["", "uno", "dos tres", f"only{seed}"]
        )
    return " ".join(words)


def edge_case_documents():
    """Return rows covering nulls, blanks, duplicate rows and ids, periodic and very long texts, and special characters."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\n\v\f\r "),
        (None, None),
        (None, generate_text("no id", 60)),
        (None, generate_text("no id either", 60)),
        (903, generate_text("twice", 60)),
        (903, generate_text("twice", 60)),
        (904, generate_text("one id", 50)),
        (904, generate_text("two texts", 50)),
        (905, "Word"),
        (906, "word"),
        (
            907,
            "ÉTÉ été İstanbul ΟΔΟΣ e\u0301 no\xa0break 東京 🙂\x00 a\x1cb\x85c\u2028d",
        ),
        (908, "a" * 3000),
        (909, "la " * 700),
        (910, "\x00" * 450),
        (911, generate_text("long", 40_000)),
        (-5, "two words"),
        (2**62, "Two\nwords\n"),
    ]


def create_documents_df(spark, rows, partitions=3):
    """Create a DataFrame of ``(doc_id, text)`` rows, with an extra column for each conflicting name."""
    ids, texts = zip(*rows, strict=True) if rows else ((), ())
    table = pa.table(
        {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    )
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def with_conflicting_columns(df):
    return df.select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def count_column_values(df, *columns):
    """Count the occurrences of each combination of values in the given columns."""
    return Counter(tuple(row) for row in df.select(*columns).collect())
