"""Merkle-tree fingerprints of documents, in DataFrame functions only.

A text is cut into sections (ended by a blank line), these into paragraphs (ended by a line
break) and these into pieces: sentences, in slices of at most 32 characters.  Every piece has a
digest, and every node above has the digest of its children's digests.  The fingerprint writes
the root, then the shortened piece digests in the shape of the tree:

    root:piece.piece,piece;piece.piece

so equal roots mean equal texts, and two fingerprints show where their texts differ.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from crewscore.llm.shared import free_name

#: Text handled together when neighbours are paired; such a block may spill to disk.
BLOCK_CHARS = 1_000_000
#: Most blocks; beyond it they grow.
MAX_BLOCKS = 1 << 16

_SECTION = r"(?<=\n\n)"
_PARAGRAPH = r"(?<=\n)"
_PIECE = r"[^.!?\n]{1,32}+[.!?\n ]*+|[.!?\n]++"
_ROOT_CHARS = 32
_LEAF_CHARS = 8


def _digest(children: Column) -> Column:
    return F.md5(F.array_join(children, ""))


def with_fingerprint(frame: DataFrame, text_column: str, name: str) -> DataFrame:
    """Add the fingerprint of a text column; a missing text counts as empty."""
    tree = free_name(frame, "fingerprint_tree")
    sections = F.transform(
        F.split(F.coalesce(F.col(text_column), F.lit("")), _SECTION),
        lambda section: F.transform(
            F.split(section, _PARAGRAPH),
            lambda paragraph: F.transform(
                F.regexp_extract_all(paragraph, F.lit(_PIECE), F.lit(0)), F.md5)))
    root = _digest(F.transform(tree, lambda section: _digest(F.transform(section, _digest))))
    shape = F.array_join(F.transform(tree, lambda section: F.array_join(F.transform(
        section, lambda paragraph: F.array_join(F.transform(
            paragraph, lambda piece: F.left(piece, F.lit(_LEAF_CHARS))), ".")), ",")), ";")
    return (frame.withColumn(tree, sections)
            .withColumn(name, F.concat(root, F.lit(":"), shape)).drop(tree))


def _below_root(fingerprint: str, separators: str) -> Column:
    return F.split(F.substring(fingerprint, _ROOT_CHARS + 2, 1 << 30), separators)


def likeness(left: str, right: str) -> Column:
    """How much of two fingerprinted texts agrees, from 0 to 1 (equal texts).

    The share of distinct pieces in common, or of pieces equal at the same place, whichever is
    larger: the first holds when text moved, the second when a text repeats itself.
    """
    ours, theirs = (F.array_remove(_below_root(name, "[.,;]"), "") for name in (left, right))
    in_place = F.size(F.filter(F.zip_with(ours, theirs, lambda a, b: a == b), lambda same: same))
    return F.when(F.col(left) == F.col(right), 1.0).otherwise(F.greatest(
        F.size(F.array_intersect(ours, theirs)) / F.size(F.array_union(ours, theirs)),
        in_place / F.greatest(F.size(ours), F.size(theirs))))


def changed_paragraphs(left: str, right: str) -> Column:
    """Numbers, from 0, of the paragraphs whose branches differ between two fingerprints."""
    branches = F.zip_with(_below_root(left, "[,;]"), _below_root(right, "[,;]"),
                          lambda a, b: ~a.eqNullSafe(b))
    return F.filter(F.transform(branches, lambda differs, at: F.when(differs, at)),
                    lambda at: at.isNotNull())


def with_next(documents: DataFrame, columns: list[str], id_column: str = "doc_id",
              size_column: str = "n_chars") -> DataFrame:
    """Add ``next``: a struct of the columns of the document with the next smaller ID.

    The smallest ID is followed by the largest.  Documents are dealt into blocks of neighbouring
    IDs, whose borders are quantiles, so no task orders the whole table; the last document
    before a border is copied into the block that needs it as a neighbour.  Documents without
    an ID come last, and rows that share an ID follow each other in text order.
    """
    ids = F.coalesce(F.col(id_column).cast("long"), F.lit(-(1 << 63)))
    total, largest = documents.agg(F.sum(size_column), F.max(ids)).first()
    blocks = min(MAX_BLOCKS, int(total or 0) // BLOCK_CHARS + 1)
    borders: list[int] = []
    if blocks > 1:
        shares = [step / blocks for step in range(1, blocks)]
        found = documents.agg(F.percentile_approx(ids, shares, 20 * blocks)).first()[0]
        borders = sorted(set(found) - {largest})
    depth = len(borders).bit_length()
    padded = F.array(*[F.lit(value).cast("long") for value in
                       borders + [None] * ((1 << depth) - len(borders))])
    own, place, guest = (free_name(documents, name) for name in ("own_id", "place", "guest"))
    steps = F.array(*[F.lit(1 << step) for step in reversed(range(depth))]) if depth else None
    # The number of borders below the ID, by binary search.
    block = F.lit(0) if steps is None else F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.element_at(padded, at + step) < F.col(own), at + step).otherwise(at))
    row = documents.withColumn(own, ids).withColumn(place, block)
    spots = F.array(
        F.struct(F.col(place).alias("block"), F.lit(0).alias("as_guest")),
        F.when(F.element_at(padded, F.col(place) + 1) == F.col(own),
               F.struct((F.col(place) + 1).alias("block"), F.lit(1).alias("as_guest"))),
        F.when(F.col(own) == F.lit(largest),
               F.struct(F.lit(0).alias("block"), F.lit(2).alias("as_guest"))))
    order = (Window.partitionBy(f"{guest}.block")
             .orderBy(f"{guest}.as_guest", F.col(own).desc(), *columns))
    return (row.withColumn(guest, F.explode(F.filter(spots, lambda spot: spot.isNotNull())))
            .withColumn("next", F.struct(*[F.lead(name).over(order).alias(name) for name in columns]))
            .filter(F.col(f"{guest}.as_guest") == 0).drop(own, place, guest))


def with_edited_tail(documents: DataFrame) -> DataFrame:
    """Add ``edited``: each text with its last third overwritten by the next one's beginning."""
    kept = F.col("n_chars") - F.floor(F.col("n_chars") / 3)
    return documents.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), kept.cast("int")),
        F.substring("next.text", F.lit(1), (F.col("n_chars") - kept).cast("int"))))
