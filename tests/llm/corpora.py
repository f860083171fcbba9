"""Helpers for building small synthetic test corpora."""

import random

DOCUMENT_COLUMNS = "doc_id long, text string"
# Names that operators use for intermediate or output columns.
COLLIDING_COLUMN_NAMES = """
    id tag _id _tag _found _result _salt _digest _source _block row digest hash lot tokens supply
    count lines node root vector cell part score segment offset pieces label
""".split()


def random_text(seed, num_words):
    """Generate a text of random words that are almost all distinct."""
    rng = random.Random(seed)
    letters = "bcdfghjklmnpqrstvwxzaeiouéß"
    return " ".join(
        "".join(rng.choices(letters, k=rng.randint(4, 9))) for _ in range(num_words)
    )


def replace_words(text, seed, num_edits):
    """Replace ``num_edits`` randomly chosen words in the text."""
    words, rng = text.split(" "), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(f"{seed}-{index}", 1)
    return " ".join(words)


def documents(spark, rows, schema=DOCUMENT_COLUMNS, num_partitions=3):
    return spark.createDataFrame(list(rows), schema).coalesce(num_partitions)


def with_colliding_columns(df):
    """Add columns that collide with operator column names, each holding its own name."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in COLLIDING_COLUMN_NAMES)
    )


def assert_colliding_columns_preserved(rows):
    assert rows and all(
        row[name] == name for row in rows for name in COLLIDING_COLUMN_NAMES
    )
