"""Small test corpora and helpers. All text here is synthetic."""

from __future__ import annotations

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from hypothesis import strategies as st

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that the operators use for their intermediate or output columns.
COLLIDING_COLUMNS = """row doc key hash size lines dropped offset block named cut spans guess weight pattern position
    _rank point unit score N_Lines n_words shard epoch copies""".split()

# Characters that affect token boundaries: contractions, digits, marks and whitespace variants.
EDGE_CASE_TEXT = st.text(
    "ab'stdlrev A7.,!\n\r\t\x0b\x1c\x85\xa0\u1680\u2003\u3000é¿漢あ٣—🙂́", max_size=50
)

_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").translate(_LOWER)


def random_text(seed, n_words, alphabet="aeioubdgklmnprst"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(1, 11))) for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def edge_case_texts():
    """Return rows with null, empty, blank, very long and unusual texts, including null and duplicate IDs."""
    shared_text = random_text("story", 90)
    long_word = "q" * 20_000
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c\n"),
        (-4, "one"),
        (-3, "ONE"),
        (-2, "Été İSTANBUL K \u00a0\u2003 \x1c\x85 \x00 漢字かな 🙂🙂\r\nlast line\n"),
        (-1, random_text("long", 60_000)),
        (2**62, f"{long_word} {long_word}z"),
        (2**62 + 1, "tick " * 400),
        (None, shared_text),
        (None, None),
        (None, random_text("nameless", 50)),
        (9001, shared_text),
        (9002, random_text("twice", 70)),
        (9002, random_text("twice", 70)),
        (9003, random_text("one id", 45)),
        (9003, random_text("two texts", 45)),
    ]


def table(spark, rows, clashing=False):
    """Build a multi-partition document DataFrame from ``(doc_id, text[, lang[, source]])`` rows."""
    docs = spark.createDataFrame(
        [(*row, None, None)[:4] for row in rows], SCHEMA
    ).coalesce(3)
    extra_columns = (
        [f"'mine' AS `{name}`" for name in [*COLLIDING_COLUMNS, "with.dot"]]
        if clashing
        else []
    )
    return docs.selectExpr("*", *extra_columns)


def row_multiset(df, *columns):
    """Collect the given columns of ``df`` as a multiset of tuples."""
    return Counter(map(tuple, df.select(*columns).collect()))


def assert_extra_columns_preserved(result, replaced=()):
    names = [
        name
        for name in [*COLLIDING_COLUMNS, "with.dot"]
        if name.lower() not in replaced
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(row_multiset(result, *(f"`{name}`" for name in names))) == {
        ("mine",) * len(names)
    }
