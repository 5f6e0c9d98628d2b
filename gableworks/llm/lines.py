"""Remove boilerplate lines shared by many documents, such as menus and notices, using only Spark SQL."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gableworks.llm.corpus import DOC_KEY_EXPR, store, unwrap_rows, wrap_rows
from gableworks.operators.frames import derive_once, summarise
from gableworks.sources.workspace import with_temp_table_cleanup

_WHITESPACE_SQL = r"' \t\n\u000B\u000C\r'"


def _lower_ascii(text_expr: str) -> str:
    """Build a SQL expression that lowercases only A to Z. ASCII text uses ``lower``, which is several times faster."""
    translate_expr = f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return f"if(length({text_expr}) = octet_length({text_expr}), lower({text_expr}), {translate_expr})"


def _line_hashes(docs: DataFrame, min_chars: int) -> DataFrame:
    """Return ``doc``, ``position`` and a 128-bit ``hash`` for each line key of at least ``min_chars`` code points."""
    lines = docs.selectExpr(DOC_KEY_EXPR, "text").selectExpr(
        "doc", r"posexplode(split(coalesce(text, ''), '\n')) AS (position, line)"
    )
    keys = lines.selectExpr(
        "doc", "position", f"btrim(line, {_WHITESPACE_SQL}) AS key"
    ).filter(f"length(key) >= {min_chars}")
    return keys.selectExpr(
        "doc", "position", f"unhex(left(sha2({_lower_ascii('key')}, 256), 32)) AS hash"
    )


@with_temp_table_cleanup
def drop_common_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40
) -> DataFrame:
    """Remove common lines from each row's ``text``, adding the original line count ``n_lines`` and ``n_dropped``.

    Text is split on line feeds. A line's key is the line with whitespace trimmed and ASCII letters
    lowercased. If a key has at least ``min_chars`` code points and occurs under at least ``min_docs``
    distinct ids, its lines are dropped from all but the largest of those ids. Line order is preserved.

    A null or empty text counts as one empty line; null stays null. Rows with the same id count as one
    document, as do all rows with a null id, which rank lowest. Counts are partially aggregated before the
    shuffle, and adaptive query execution handles join skew from very common lines. Texts are shuffled only
    once, to join with the positions to drop. Other columns pass through unless they share a name with an
    output column. Empty input returns no rows.
    """
    lines = store(_line_hashes(docs, min_chars), "lines")
    line_doc_pairs = lines.select("hash", "doc.doc_id").distinct()
    common_lines = summarise(
        line_doc_pairs, ["hash"], n_docs="count(*)", keeper="max(doc_id)"
    ).filter(f"n_docs >= {min_docs}")
    lines_to_drop = lines.join(store(common_lines, "common"), "hash").filter(
        "doc.doc_id IS DISTINCT FROM keeper"
    )
    drop_positions = store(
        summarise(lines_to_drop, ["doc"], dropped="collect_set(position)"), "dropped"
    )

    rows = derive_once(
        wrap_rows(docs).join(drop_positions, "doc", "left"),
        lines=r"split(coalesce(row.text, ''), '\n')",
    )
    kept_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), position -> lines[position])"
    return unwrap_rows(
        rows,
        text=F.expr(
            rf"if(dropped IS NULL OR row.text IS NULL, row.text, array_join({kept_lines_expr}, '\n'))"
        ),
        n_lines=F.expr("bigint(size(lines))"),
        n_dropped=F.expr("bigint(coalesce(array_size(dropped), 0))"),
    )
