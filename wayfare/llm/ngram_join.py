"""Jaccard join of documents on their word n-grams, by vertical partitioning.

The n-grams of all documents share one global order (that of their 64-bit
hashes).  The order is cut into fragments, and every document's set is cut
with it.

* Sift.  A linked set lacks few n-grams of the other, so most of the first ones
  in an order common to all occur in both.  Documents with too many that occur
  nowhere else link with nothing, and leave before anything costly is done.
* Search.  Two sets with a Jaccard similarity of at least ``percent`` % differ
  in at most D n-grams, where D follows from their sizes.  Cut into more than
  D fragments, they agree on a whole fragment.  So only documents that share a
  fragment can link, and no link can be missed.  N-grams of passages that many
  documents repeat are left out of the fragments, which changes none of this
  and keeps unrelated documents apart.
* Count.  Documents connected by shared fragments form a family.  Inside a
  family, the overlap of every pair is counted fragment by fragment and summed
  per pair.  A large family is dealt out as pairs of tiles, and a tile pair
  reports one row for each linked document, never the pairs themselves.

Documents with equal sets are one entry with a weight throughout.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfare.llm.pieces import ByteWords, byte_table, mixed, text_slices
from wayfare.llm.sizes import join_small
from wayfare.operators.components import connected_components
from wayfare.session import materialize

#: Sizes in one level differ by this factor at most; a level has one number of fragments.
LEVEL_RATIO = 1.3
#: Documents and n-grams of one tile.
TILE_DOCS, TILE_NGRAMS = 1024, 1 << 20
#: Distinct n-grams whose partial overlaps are counted at once.
FRAGMENT_COLUMNS = 2048

#: An n-gram in this many documents is frequent.
FREQUENT = 30
#: Places of the table in which frequent n-grams are counted.
PLACES = 1 << 22
#: Fragments for every difference that there may be.
SPARE = 1.3
#: First n-grams of documents that are compared at once to find those that occur twice.
PART_NGRAMS = 1 << 21

_ODD = np.uint64(0x9E3779B97F4A7C15)
_WORDS = byte_table(b" \t\n\v\f\r")


def ngram_sets(texts: pa.Array, n: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct 64-bit hashes of its ``n``-word shingles.

    A text of fewer words has its whole sequence as the only shingle; one
    without words has none.
    """
    found = ByteWords(pc.ascii_lower(texts), _WORDS)
    flat = found.hashes()
    size = max(0, len(flat) - n + 1)
    rolled = np.full(size, n, np.uint64)
    for i in range(n):
        rolled = mixed(rolled * _ODD + flat[i : i + size])
    for a, b in zip(found.bounds[:-1], found.bounds[1:]):
        if b - a >= n:
            yield np.unique(rolled[a : b - n + 1])
        elif b > a:
            short = np.array([b - a], np.uint64)
            for i in range(a, b):
                short = mixed(short * _ODD + flat[i : i + 1])
            yield short
        else:
            yield flat[:0]


def largest_difference(size: int, percent: int) -> int:
    """N-grams in which two linked sets of at most ``size`` n-grams can differ."""
    return 2 * size * (100 - percent) // (100 + percent)


def _level_top(level: int) -> int:
    """The largest size in a level; sizes grow by ``LEVEL_RATIO``."""
    return math.ceil(LEVEL_RATIO ** (level + 1)) - 1


def _levels(size: int, percent: int) -> range:
    """The level of a set and, if a larger linked set can lie in a higher one, that too."""
    own = max(0, int(math.log(size, LEVEL_RATIO)) - 1)
    while _level_top(own) < size:
        own += 1
    last = own
    while _level_top(last) < size * 100 // percent:
        last += 1
    return range(own, last + 1)


def fragment_count(level: int, percent: int) -> tuple[int, int]:
    """``(differences, fragments)`` of a level.

    There are more fragments than differences, with enough to spare that
    hardly any set leaves so many fragments empty that its filled ones could
    all be hit by differences.
    """
    top = _level_top(level)
    most = largest_difference(top, percent)
    if not most:
        return 0, 1
    empty = math.exp(-top / LEVEL_RATIO / (most + 1)) * (most + 1)
    return most, max(most + 1 + math.ceil(empty + 4 * math.sqrt(empty)), math.ceil(SPARE * (most + 1)))


def _place(ngrams: np.ndarray) -> np.ndarray:
    return (ngrams & np.uint64(PLACES - 1)).astype(np.int64)


def _set_hash(ngrams: np.ndarray) -> int:
    return int(mixed(ngrams).sum(dtype=np.uint64).view(np.int64))


def _survey(documents: DataFrame, n: int) -> DataFrame:
    """One pass over all texts: rows for documents, and rows that report frequent n-grams.

    A document's row has the size of its set and a 128-bit hash of it.  Each
    task also counts its documents by n-gram in a table of fixed size, and
    reports the places that stand out from the mass of single n-grams.
    """
    names = ["doc_id", "n_shingles", "h1", "h2", "place", "documents"]

    def rows_of(*columns: list | np.ndarray | pa.Array) -> pa.RecordBatch:
        size = next(len(c) for c in columns if c is not None)
        return pa.RecordBatch.from_arrays([pa.nulls(size, pa.int64()) if c is None else pa.array(c, pa.int64()) for c in columns], names=names)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(PLACES, np.int32)
        for rows in text_slices(batches, "text"):
            sets = list(ngram_sets(rows.column("text"), n))
            counts += np.bincount(_place(np.concatenate(sets)), minlength=PLACES).astype(np.int32)
            first = [_set_hash(s) for s in sets]
            second = [_set_hash(s * _ODD) for s in sets]
            yield rows_of(rows.column("doc_id"), [len(s) for s in sets], first, second, None, None)
        mean = counts.mean()
        held = np.flatnonzero(counts > 2 + mean + 6 * math.sqrt(mean))
        yield rows_of(None, None, None, None, held, counts[held])

    return documents.mapInArrow(run, ", ".join(f"{name} bigint" for name in names))


def _frequent(survey: DataFrame) -> np.ndarray:
    """Which of ``PLACES`` hold an n-gram of ``FREQUENT`` documents or more, by the tasks' reports.

    A frequent n-gram that is missed costs time, not links.
    """
    found = survey.filter("place is not null").groupBy("place").agg(F.sum("documents").alias("documents"))
    table = np.zeros(PLACES, bool)
    table[found.filter(F.col("documents") >= FREQUENT).select("place").toPandas()["place"].to_numpy(np.int64)] = True
    return table


def first_ngrams(size: int, percent: int) -> tuple[int, int]:
    """``(first, least)``: how many n-grams of a set are looked at, in an order
    common to all sets, and how many of those any linked set has among its own.

    A set has at most ``missing`` n-grams that a linked one lacks.  Of two linked
    sets, take the one whose first n-grams end earlier in the order: all of them
    that the other set holds are among the other's first ones too.  Those are
    ``spare`` at least, by the size of the smaller set.
    """

    def parts(size: int) -> tuple[int, int]:
        missing = size * (100 - percent) // 100
        return missing, min(size - missing, missing // 2 + 1)

    return sum(parts(size)), parts(-(-size * percent // 100))[1]


def _first_by_part(documents: DataFrame, n: int, percent: int, frequent: np.ndarray, parts: int) -> DataFrame:
    """The first n-grams of all documents, dealt to ``parts`` by hash and packed.

    A row has 32 bits of each n-gram, the hashes ``h1`` of the sets they are from,
    and the number from each set.  Frequent n-grams come last in the order and
    are not dealt, so none fills a part; they count as found elsewhere.  Rows
    without ``ngrams`` have the number of those, less what a link takes.
    """
    packed = np.packbits(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed).astype(bool)
        for rows in text_slices(batches, "text"):
            hashes, balance, sets = [], [], []
            for ngrams in ngram_sets(rows.column("text"), n):
                if len(ngrams):
                    first, least = first_ngrams(len(ngrams), percent)
                    sets.append(ngrams[~table[_place(ngrams)]][:first])
                    hashes.append(_set_hash(ngrams))
                    balance.append(first - len(sets[-1]) - least)
            if not sets:
                continue
            hashes = np.array(hashes, np.int64)
            flat, owner = mixed(np.concatenate(sets)), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
            part = ((flat >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)
            order = np.argsort(part, kind="stable")
            flat, owner, part = flat[order].astype(np.uint32), owner[order], part[order]
            found = [(int(hashes[0] % parts), None, hashes.tobytes(), np.array(balance, np.int32).tobytes())]
            starts = np.flatnonzero(np.diff(part, prepend=-1))
            for a, b in zip(starts, np.append(starts[1:], len(part))):
                held, counts = np.unique(owner[a:b], return_counts=True)
                found.append((int(part[a]), flat[a:b].tobytes(), hashes[held].tobytes(), counts.astype(np.int32).tobytes()))
            kinds = (pa.int64(), pa.binary(), pa.binary(), pa.binary())
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names=["part", "ngrams", "sets", "counts"])

    return documents.mapInArrow(run, "part bigint, ngrams binary, sets binary, counts binary")


def _found_elsewhere(rows: pd.DataFrame) -> pd.DataFrame:
    """For one part: the sets with n-grams that another set has too, and their number."""

    def flat(column: pd.Series, kind: type) -> np.ndarray:
        return np.frombuffer(b"".join(column), kind)

    dealt = rows["ngrams"].notna()
    whole = rows[~dealt]
    hashes, counts = [flat(whole["sets"], np.int64)], [flat(whole["counts"], np.int32)]
    if dealt.any():
        rows = rows[dealt]
        ngrams, owner = flat(rows["ngrams"], np.uint32), np.repeat(flat(rows["sets"], np.int64), flat(rows["counts"], np.int32))
        order = np.argsort(ngrams, kind="stable")
        ngrams, owner = ngrams[order], owner[order]
        starts = np.flatnonzero(np.append(True, ngrams[1:] != ngrams[:-1]))
        common = np.minimum.reduceat(owner, starts) < np.maximum.reduceat(owner, starts)
        held = np.unique(owner[np.repeat(common, np.diff(np.append(starts, len(ngrams))))], return_counts=True)
        hashes.append(held[0])
        counts.append(held[1])
    return pd.DataFrame({"h1": np.concatenate(hashes), "found": np.concatenate(counts).astype(np.int64)})


def _sifted(documents: DataFrame, n: int, percent: int, frequent: np.ndarray, total: int) -> DataFrame:
    """``h1`` of the sets that may have a link: enough of their first n-grams occur in other sets.

    ``total`` is the number of n-grams in all documents.  Copies add the same
    balance each, so they need not be told apart.
    """
    parts = 1 + first_ngrams(total, percent)[0] // PART_NGRAMS
    found = _first_by_part(documents, n, percent, frequent, parts).groupBy("part").applyInPandas(_found_elsewhere, "h1 bigint, found bigint")
    return found.groupBy("h1").agg(F.sum("found").alias("balance")).filter("balance >= 0").select("h1")


def _fragment_hashes(ngrams: np.ndarray, count: int, salt: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The fragments that sorted ``ngrams`` fill of ``count``, and a hash of each one's n-grams."""
    place = ((ngrams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    starts = np.flatnonzero(np.diff(place, prepend=np.uint64(count)))
    if not len(starts):
        return place, ngrams
    return place[starts], mixed(np.add.reduceat(mixed(ngrams), starts) + mixed(place[starts] + salt))


def fragment_keys(ngrams: np.ndarray, percent: int, frequent: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """For each level of the set: hashes of its fragments without ``frequent``
    n-grams, and how many of them any linked set has in common with it.

    Differences hit at most as many fragments as there are differences, and
    leave the other filled ones alike.  A set that fills no more fragments than
    that, because most of its n-grams are frequent, also gives its fragments
    with all n-grams: two linked sets of that kind agree on one of those.  Where
    even these are too few, only empty fragments might agree, and they are given
    too.
    """
    found = []
    levels = _levels(len(ngrams), percent) if len(ngrams) else ()
    rare = ngrams[~frequent[_place(ngrams)]]
    for level in levels:
        most, count = fragment_count(level, percent)
        salt = np.uint64(level << 40)
        filled, keys = _fragment_hashes(rare, count, salt)
        shared = max(1, len(filled) - most)
        if len(filled) <= most:
            filled, whole = _fragment_hashes(ngrams, count, salt)
            keys = np.union1d(keys, whole)
            if len(filled) <= most:
                empty = np.setdiff1d(np.arange(count, dtype=np.uint64), filled)
                keys = np.concatenate((keys, mixed(mixed(empty + salt))))
        found.append((keys, shared))
    return found


def _fragments(documents: DataFrame, n: int, percent: int, frequent: np.ndarray) -> DataFrame:
    """Rows ``(doc_id, key, level, least)``: the fragment keys of every document.

    ``level`` tells the keys of a document's levels apart, and ``least`` of
    those must be shared for any link at that level.
    """
    packed = np.packbits(frequent)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.unpackbits(packed).astype(bool)
        for rows in text_slices(batches, "text"):
            ids, keys, levels, least = [], [], [], []
            for doc_id, ngrams in zip(rows.column("doc_id").to_pylist(), ngram_sets(rows.column("text"), n)):
                for level, (own, shared) in enumerate(fragment_keys(ngrams, percent, table)):
                    ids.append(doc_id)
                    keys.append(own.view(np.int64))
                    levels.append(level)
                    least.append(shared)
            if keys:
                sizes = [len(k) for k in keys]
                columns = [np.repeat(np.array(ids, np.int64), sizes), np.concatenate(keys)]
                columns += [np.repeat(np.array(x, np.int32), sizes) for x in (levels, least)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["doc_id", "key", "level", "least"])

    return documents.mapInArrow(run, "doc_id bigint, key bigint, level int, least int")


def _families(fragments: DataFrame) -> DataFrame:
    """``(doc_id, family)``: documents connected by shared fragments, two or more in each family.

    A document that shares fewer fragments with all others together than a
    link takes has no link and leaves; that is done twice, since its partners
    may then have too few.  Fragments are summed up before they are joined with
    their documents, so a fragment of very many documents can be split.
    """
    for _ in range(2):
        fragments = materialize(fragments, "fragments")
        common = fragments.groupBy("key").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).filter("hub < last")
        shared = fragments.join(materialize(common.select("key"), "common-keys"), "key")
        shared = materialize(shared.select("doc_id", "key", "level", "least"), "shared-fragments")
        enough = shared.groupBy("doc_id", "level").agg((F.count("*") >= F.max("least")).alias("enough")).filter("enough")
        fragments = shared.join(enough.select("doc_id", "level"), ["doc_id", "level"])
    fragments = materialize(fragments.select("doc_id", "key"), "fragments")
    hubs = materialize(fragments.groupBy("key").agg(F.min("doc_id").alias("b")), "fragment-hubs")
    edges = fragments.join(hubs, "key").select(F.col("doc_id").alias("a"), "b").filter("a <> b").distinct()
    return connected_components(edges).select(F.col("node").alias("doc_id"), F.col("component_id").alias("family"))


def _tiled(members: DataFrame) -> DataFrame:
    """Deal the members of each family out to tasks of bounded size.

    A family that fits into one tile goes to a task together with others; a
    larger one becomes tiles, and each member goes to the tasks of all tile
    pairs that hold its tile.
    """
    members = members.withColumn("ngrams", F.col("n_shingles"))
    sizes = members.groupBy("family").agg(F.count("*").alias("docs"), F.sum("ngrams").alias("total"))
    tiles = F.ceil(F.greatest(F.col("docs") / TILE_DOCS, F.col("total") / TILE_NGRAMS)).cast("int")
    sizes = materialize(sizes.select("family", "total", tiles.alias("tiles")), "families")
    small = sizes.filter("tiles = 1").agg(F.sum("total")).first()[0] or 0
    tasks = 1 + small // TILE_NGRAMS
    tile = F.pmod(F.xxhash64("doc_id"), F.col("tiles"))
    return (
        members.join(sizes.select("family", "tiles"), "family")
        .withColumn("tile", tile.cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
        .withColumn("lower", F.least("tile", "other"))
        .withColumn("upper", F.greatest("tile", "other"))
        .withColumn("task", F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("family"), F.lit(tasks))).otherwise(F.xxhash64("family", "lower", "upper")))
        .select("doc_id", "family", "weight", "tile", "lower", "upper", "task")
    )


def overlaps(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Common n-grams of every pair: partial counts by fragment of the n-gram order, summed."""
    total = np.zeros((len(left), len(right)), np.float32)

    def rows(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        return np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])

    (a, a_row), (b, b_row) = rows(left), rows(right)
    shared = np.intersect1d(a, b)
    if not len(shared):
        return total
    sides = []
    for flat, row, count in ((a, a_row, len(left)), (b, b_row, len(right))):
        at = np.minimum(np.searchsorted(shared, flat), len(shared) - 1)
        held = shared[at] == flat
        order = np.argsort(at[held], kind="stable")
        sides.append((at[held][order], row[held][order], count))
    for start in range(0, len(shared), FRAGMENT_COLUMNS):
        parts = []
        for at, row, count in sides:
            x, y = np.searchsorted(at, (start, start + FRAGMENT_COLUMNS))
            part = np.zeros((count, min(FRAGMENT_COLUMNS, len(shared) - start)), np.float32)
            part[row[x:y], at[x:y] - start] = 1
            parts.append(part)
        total += parts[0] @ parts[1].T
    return total


def spanning_labels(a: np.ndarray, b: np.ndarray, count: int) -> np.ndarray:
    """For nodes 0 to ``count`` - 1 and edges (a, b): the smallest node of each node's component."""
    label = np.arange(count)
    while len(a):
        low = np.minimum(label[a], label[b])
        before = label.copy()
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        while (label != label[label]).any():
            label = label[label]
        if (before == label).all():
            break
    return label


def _links(members: DataFrame, percent: int) -> DataFrame:
    """Rows ``(doc_id, to, n_links)``: a linked document, the smallest one it
    is connected with in this task, and its links there, copies counted."""

    def one(rows: pd.DataFrame) -> pd.DataFrame | None:
        rows = rows.sort_values("doc_id")
        sets = [np.frombuffer(x, np.uint64) for x in rows["ngrams"]]
        ids, weight = rows["doc_id"].to_numpy(), rows["weight"].to_numpy()
        size = np.array([len(s) for s in sets])
        lower = np.flatnonzero(rows["tile"] == rows["lower"])
        upper = np.flatnonzero(rows["tile"] == rows["upper"])
        if not len(lower) or not len(upper):
            return None
        common = overlaps([sets[i] for i in lower], [sets[i] for i in upper])
        either = size[lower][:, None] + size[upper][None, :] - common
        linked = 100 * common.astype(np.float64) >= percent * either
        if rows["lower"].iat[0] == rows["upper"].iat[0]:
            np.fill_diagonal(linked, False)
        x, y = np.nonzero(linked)
        if not len(x):
            return None
        count = np.zeros(len(rows), np.int64)
        count[lower] += linked @ weight[upper]
        if rows["lower"].iat[0] != rows["upper"].iat[0]:
            count[upper] += weight[lower] @ linked
        label = spanning_labels(lower[x], upper[y], len(rows))
        held = count > 0
        return pd.DataFrame({"doc_id": ids[held], "to": ids[label][held], "n_links": count[held]})

    def task(rows: pd.DataFrame) -> pd.DataFrame:
        found = [x for _, part in rows.groupby(["family", "lower", "upper"], sort=False) if (x := one(part)) is not None]
        return pd.concat(found) if found else pd.DataFrame({"doc_id": [], "to": [], "n_links": []}, dtype="int64")

    return members.groupBy("task").applyInPandas(task, "doc_id bigint, to bigint, n_links bigint")


def _with_ngrams(documents: DataFrame, n: int) -> DataFrame:
    """Replace ``text`` by ``ngrams``, the packed sorted hashes of its shingles."""
    others = [f for f in documents.schema.fields if f.name != "text"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in text_slices(batches, "text"):
            sets = pa.array([s.tobytes() for s in ngram_sets(rows.column("text"), n)], pa.binary())
            yield pa.RecordBatch.from_arrays([rows.column(f.name) for f in others] + [sets], names=[f.name for f in others] + ["ngrams"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in others) + ", ngrams binary"
    return documents.mapInArrow(run, schema)


def ngram_jaccard_groups(documents: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Link documents whose sets of ``n``-word shingles have a Jaccard similarity of ``percent`` % or more.

    ``documents`` needs ``doc_id`` (unique, not null) and ``text``; other
    columns are ignored.  Words are runs of characters other than ASCII white
    space, with A-Z lower-cased.  Returns one row per document: ``doc_id``,
    ``n_shingles``, ``n_links`` (other documents linked directly, copies
    included) and ``component_id`` (the smallest document reachable by
    links).  A null or blank text has no shingles and links with nothing; an
    empty table gives an empty result.
    """
    documents = documents.select(F.col("doc_id").cast("bigint"), "text")
    survey = materialize(_survey(documents, n), "ngram-survey")
    profiles = survey.filter("doc_id is not null").drop("place", "documents")
    # Documents with equal sets are represented by the first of them.
    same = ["n_shingles", "h1", "h2"]
    entries = profiles.filter("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("entry"), F.count("*").alias("weight"))
    entries = materialize(entries, "ngram-entries")
    frequent = _frequent(survey)
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    sifted = materialize(_sifted(documents, n, percent, frequent, total), "sifted-sets")
    unique = join_small(documents, entries.join(sifted, "h1", "left_semi").select(F.col("entry").alias("doc_id")), "doc_id")
    families = materialize(_families(_fragments(unique, n, percent, frequent)), "ngram-families")
    members = materialize(
        families.join(entries.select(F.col("entry").alias("doc_id"), "weight", "n_shingles"), "doc_id"), "family-members"
    )
    dealt = materialize(_tiled(members), "family-tasks")
    texts = join_small(documents, dealt.select("doc_id").distinct(), "doc_id")
    links = materialize(_links(_with_ngrams(texts, n).join(dealt, "doc_id"), percent), "ngram-links")
    groups = connected_components(links.select(F.col("doc_id").alias("a"), F.col("to").alias("b")))
    counts = links.groupBy("doc_id").agg(F.sum("n_links").alias("linked"))
    found = (
        entries.join(groups.select(F.col("node").alias("entry"), "component_id"), "entry", "left")
        .join(counts.withColumnRenamed("doc_id", "entry"), "entry", "left")
        .select(*same, "weight", F.coalesce("component_id", "entry").alias("component_id"), F.coalesce("linked", F.lit(0)).alias("linked"))
    )
    return (
        profiles.join(found, same, "left")
        .select(
            "doc_id",
            "n_shingles",
            F.coalesce(F.col("linked") + F.col("weight") - 1, F.lit(0)).alias("n_links"),
            F.coalesce("component_id", "doc_id").alias("component_id"),
        )
    )
