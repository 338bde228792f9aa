"""Small test corpora and reference implementations for checking results. All text is synthetic."""

import hashlib
import random
from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from rotorlens.operators.sizing import create_small_dataframe

# Syllables for each synthetic language.
SYLLABLES = {
    "aa": "ka lo mi nu ta se ri po an el".split(),
    "bb": "sch ung ver ach tz ei ö ber keit pf".split(),
    "cc": "ду ша ны ко ле ст ов ри ба же".split(),
}


def words(count, seed, lang="aa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count, seed, lang="aa"):
    return " ".join(words(count, seed, lang))


def replace_random_words(original, n_edits, seed):
    """Return the text with up to `n_edits` randomly chosen words replaced."""
    rng = random.Random(seed)
    tokens = original.split()
    for word in words(n_edits, seed, "bb"):
        tokens[rng.randrange(len(tokens))] = word
    return " ".join(tokens)


def edge_case_rows():
    """Return rows covering null, blank and long texts, null and duplicate ids, duplicate rows and unusual Unicode."""
    duplicate_row = (6, prose(70, "repeated"))
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\v\f\r "),
        (None, None),
        (None, prose(60, "no id")),
        (-1, prose(60, "negative id")),
        (5, prose(50, "first of an id")),
        (5, prose(55, "second of an id")),
        duplicate_row,
        duplicate_row,
        (7, "\0 İstanbul\xa0ÄÖ\u2028 字字字 😀\x1c,;:\x85 <|endoftext|>"),
        (2**63 - 1, prose(120_000, "very long")),
    ]


def documents(spark, rows, schema="doc_id bigint, text string"):
    return create_small_dataframe(spark, rows, schema).repartition(3)


def with_conflicting_columns(df, *names):
    """Add columns whose names collide with an operator's output and intermediate columns."""
    return df.withColumns(
        {
            name: lit("mine")
            for name in (*names, "a.b", "count", "position", "root", "first")
        }
    )


def assert_conflicting_columns_preserved(df):
    assert len(set(df.columns)) == len(df.columns)
    assert {"a.b", "count", "position", "root", "first"} <= {
        name for name, dtype in df.dtypes if dtype == "string"
    }
    assert not [name for name in df.columns if name.startswith("_")]


def write_corpus(output_dir, name, **columns):
    output_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.table(columns), output_dir / f"{name}.parquet")
    return str(output_dir)


def sha256(content):
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def encoded(text):
    return (text or "").encode()


def repeat_masks(sequences, window):
    """Return a mask per sequence marking the elements of windows that occur more than once in the corpus."""
    counts = Counter(
        sequence[i : i + window]
        for sequence in sequences
        for i in range(len(sequence) - window + 1)
    )
    masks = [bytearray(len(sequence)) for sequence in sequences]
    for sequence, mask in zip(sequences, masks, strict=True):
        for start in range(len(sequence) - window + 1):
            if counts[sequence[start : start + window]] > 1:
                mask[start : start + window] = b"\1" * window
    return masks


def mask_to_ranges(mask):
    boundaries = [
        i for i in range(len(mask) + 1) if any(mask[i : i + 1]) != any(mask[i - 1 : i])
    ]
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def drop_masked(sequence, mask):
    return [
        element
        for element, is_masked in zip(sequence, mask, strict=True)
        if not is_masked
    ]
