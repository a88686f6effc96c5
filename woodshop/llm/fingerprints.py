"""Document fingerprints: a Merkle tree over a text's sections, paragraphs
and pieces, written as one string.

A section ends with an empty line, a paragraph with a line break, and a piece
is the start of a sentence or the next stretch of at most `PIECE_CHARS` code
points. Pieces are hashed, and every level above hashes the hashes below it.
The fingerprint is the root, a colon and the tree's leaves as six-digit codes:
`<root>:c1 c2.c3/c4` has the paragraphs `c1 c2` and `c3` in its first section.

Equal texts have equal fingerprints, and the roots alone decide equality. The
leaves tell how alike two texts are and which paragraphs differ, without
reading the texts. A null text counts as empty. Everything is built-in Spark
expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PIECE_CHARS = 48
CODE_DIGITS = 6

_PIECES = r"[^.!?\n]{1,%d}[.!?\n]{0,8}|[.!?\n]{1,8}" % PIECE_CHARS


def _parent(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _tree(text: Column) -> Column:
    """Hashes of the pieces, by section and paragraph."""

    def paragraph(p):
        return F.transform(F.regexp_extract_all(p, F.lit(_PIECES), F.lit(0)), F.md5)

    def section(s):
        return F.transform(F.split(s, r"(?<=\n)"), paragraph)

    return F.transform(F.split(F.coalesce(text, F.lit("")), r"(?<=\n\n)"), section)


def _written(tree: Column) -> Column:
    root = _parent(F.transform(tree, lambda s: _parent(F.transform(s, _parent))))

    def codes(p):
        return F.array_join(F.transform(p, lambda h: F.substring(h, 1, CODE_DIGITS)), " ")

    leaves = F.array_join(F.transform(tree, lambda s: F.array_join(F.transform(s, codes), ".")), "/")
    return F.concat(root, F.lit(":"), leaves)


def with_fingerprints(df: DataFrame, texts: dict[str, str]) -> DataFrame:
    """`df` with a fingerprint column for each text column; `texts` maps the
    new column's name to the text column's."""
    trees = {name: f"__tree_{i}" for i, name in enumerate(texts)}
    out = df.withColumns({trees[name]: _tree(F.col(f"`{column}`")) for name, column in texts.items()})
    return out.withColumns({name: _written(F.col(tree)) for name, tree in trees.items()}).drop(*trees.values())


def root(fingerprint: Column) -> Column:
    return F.substring_index(fingerprint, ":", 1)


def _leaves(fingerprint: Column) -> Column:
    return F.array_distinct(F.split(F.substring_index(fingerprint, ":", -1), "[ ./]"))


def likeness(a: Column, b: Column) -> Column:
    """How much two fingerprints have in common, from 0 (no piece) to 1
    (equal texts): twice the shared distinct leaves over both sides' leaves."""
    la, lb = _leaves(a), _leaves(b)
    shared = F.size(F.array_intersect(la, lb))
    return F.when(root(a) == root(b), 1.0).otherwise(
        F.least(F.lit(1.0), F.lit(2.0) * shared / (F.size(la) + F.size(lb)))
    )


def changed_paragraphs(a: Column, b: Column) -> Column:
    """Where `a` was edited: (section, paragraph), from 0, of every paragraph
    of `a` that `b` does not hold."""

    def paragraphs(fingerprint):
        sections = F.split(F.substring_index(fingerprint, ":", -1), "/")
        return F.flatten(
            F.transform(
                sections,
                lambda s, i: F.transform(
                    F.split(s, r"\."),
                    lambda p, j: F.struct(i.alias("section"), j.alias("paragraph"), p.alias("codes")),
                ),
            )
        )

    held = F.transform(paragraphs(b), lambda p: p["codes"])
    changed = F.filter(paragraphs(a), lambda p: ~F.array_contains(held, p["codes"]))
    return F.transform(changed, lambda p: F.struct(p["section"].alias("section"), p["paragraph"].alias("paragraph")))
