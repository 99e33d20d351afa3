"""Groups of documents whose sets of five-word shingles are alike.

Two documents link when the Jaccard similarity of their sets reaches the threshold, compared in whole numbers.

1. One pass over the texts gives every document its set size, a 128-bit fingerprint of the set and band keys made of
   minimum hashes. Equal sets become one class at once.
2. Classes that share a band key may link. A star around the smallest class of each key joins them into families;
   edges grow with the number of keys, never with the square of a group. A pair at similarity 0.8 shares none of the
   40 keys with probability below 1e-9.
3. Inside a family, an index lists for each shingle the sets that hold it, ordered by set size. A set's overlaps with
   all others are derived from those of the set before it, which is much alike: only lists of shingles in which the
   two differ are read, and only their stretch of admissible sizes. Families too large for a task are cut into
   tiles, and each pair of tiles is a task. A task returns each set's number of links, and of the links themselves
   only those that join two groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm.graph import Forest, components, name_groups
from changeflow.llm.text import mix, slices, utf8, word_hashes
from changeflow.llm.worker import free_memory
from changeflow.session import run_folder, send_small_batches
from changeflow.sinks.files import write_and_read

WORDS = 5
BANDS, ROWS = 40, 4
TILE_SHINGLES = 400_000
SHORT_HASHES = 1 << 20
_DRAW = np.random.default_rng(7)
_PLACE = _DRAW.integers(1, 1 << 63, WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_TIMES = _DRAW.integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLUS = _DRAW.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint32)
_BAND = _DRAW.integers(1, 1 << 63, (ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all texts in one array, and where each text's set starts."""
    words, first = word_hashes(*utf8(texts))
    n_words = np.diff(first)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    every = np.zeros(len(words), np.uint64)
    for k in range(WORDS):
        every += padded[k:k + len(words)] * _PLACE[k]
    every = mix(every)
    sets = []
    for a, n in zip(first[:-1].tolist(), n_words.tolist(), strict=True):
        if n >= WORDS:
            s = np.sort(every[a:a + n - WORDS + 1])
            sets.append(s[np.concatenate([[True], s[1:] != s[:-1]])])
        elif n:
            sets.append(mix((words[a:a + n] * _PLACE[:n]).sum(keepdims=True) + np.uint64(n)))
        else:
            sets.append(words[:0])
    return (np.concatenate(sets) if sets else words[:0]), np.cumsum([0, *map(len, sets)])


def _fingerprints(tokens: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(tokens ^ np.uint64(seed)))]) for seed in (1, 2)]
    return tuple((s[at[1:]] - s[at[:-1]]).view(np.int64) for s in sums)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        free_memory()
        for part in slices(batch, "text"):
            tokens, at = shingle_sets(part.column("text"))
            size = np.diff(at)
            full = np.flatnonzero(size)
            bands = np.zeros((len(full), BANDS), np.int64)
            if len(full):
                short, lows = (tokens >> np.uint64(32)).astype(np.uint32), np.empty((ROWS, len(full)), np.uint64)
                for band in range(BANDS):
                    for row in range(ROWS):
                        k = band * ROWS + row
                        lows[row] = np.minimum.reduceat(short * _TIMES[k] + _PLUS[k], at[:-1][full])
                    bands[:, band] = mix((lows * _BAND).sum(0) + np.uint64(band)).view(np.int64)
            ends = np.zeros(len(size) + 1, np.int32)
            ends[full + 1] = BANDS
            keys = pa.ListArray.from_arrays(np.cumsum(ends, dtype=np.int32), bands.ravel())
            one, two = _fingerprints(tokens, at)
            yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(size), pa.array(one), pa.array(two), keys],
                                             ["id", "n_shingles", "one", "two", "bands"])


def overlaps(index: tuple, tokens: np.ndarray, before: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How many of ``tokens`` each indexed set holds, given the counts of the set ``before``."""
    names, ends, members = index

    def held(some: np.ndarray) -> np.ndarray:
        k = np.minimum(np.searchsorted(names, some), len(names) - 1)
        k = k[names[k] == some]
        start, n = ends[k], ends[k + 1] - ends[k]
        within = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        return np.bincount(members[np.repeat(start, n) + within], minlength=len(counts))

    gone, new = np.setdiff1d(before, tokens, True), np.setdiff1d(tokens, before, True)
    if len(gone) + len(new) >= len(tokens):
        return held(tokens)
    return counts + held(new) - held(gone)


def links_in(sets: list[np.ndarray], copies: np.ndarray, left: np.ndarray, percent: int) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links between ``sets`` that join two groups, and how many documents each set links with, given the ``copies`` of
    every set. Sets marked ``left`` are indexed; all others are held against them, or the marked ones against each
    other if no others are there."""
    size = np.array([len(s) for s in sets])
    indexed = np.flatnonzero(left)
    indexed = indexed[np.argsort(size[indexed], kind="stable")]
    probes = np.flatnonzero(~left) if not left.all() else indexed
    probes = probes[np.lexsort((size[probes], [sets[p][0] for p in probes]))]
    members = np.repeat(np.arange(len(indexed)), size[indexed])
    flat = np.concatenate([sets[i] for i in indexed])
    order = np.argsort(flat, kind="stable")  # keeps each list in order of set size
    flat, members = flat[order], members[order]
    starts = np.flatnonzero(np.concatenate([[True], flat[1:] != flat[:-1]]))
    index = flat[starts], np.append(starts, len(flat)), members
    forest, found, sizes, links = Forest(len(sets)), [], size[indexed], np.zeros(len(sets), np.int64)
    before, counts = flat[:0], np.zeros(len(indexed), np.int64)
    for p in probes.tolist():
        counts = overlaps(index, sets[p], before, counts)
        before, n = sets[p], size[p]
        low, high = np.searchsorted(sizes, [-(-n * percent // 100), n * 100 // percent + 1])
        shared = counts[low:high]
        hits = indexed[np.flatnonzero(100 * shared >= percent * (n + sizes[low:high] - shared)) + low]
        hits = hits[hits != p]
        links[p] += copies[hits].sum()
        if not left[p]:  # marked sets meet each other from both sides
            links[hits] += copies[p]
        found += [(p, q) for q in hits.tolist() if forest.join(p, q)]
    return found, links


def family_links(spark: SparkSession, texts: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that join the sets of each family, by fingerprint, and rows without b that add up to each set's
    number of ``links``. ``families`` has, for each set, the id of a row with it, the fingerprint ``one``, copies,
    n_shingles and family."""
    total = families.groupBy("family").agg(F.sum("n_shingles").alias("held"))
    groups = int(total.agg(F.sum("held")).first()[0] or 0) // TILE_SHINGLES + 1
    groups = max(groups, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tiles = F.ceil(F.col("held") / TILE_SHINGLES).cast("int")
    tile = F.pmod(F.xxhash64("id"), F.col("tiles")).cast("int")
    # Small families share tasks; a large one has a task for each pair of its tiles.
    pairs = F.when(F.col("tiles") == 1, F.array(F.struct(
        F.pmod(F.xxhash64("family"), F.lit(groups)).alias("task"), F.lit(-1).alias("i"), F.lit(-1).alias("j")))
    ).otherwise(F.transform(F.sequence(F.lit(0), F.col("tiles") - 1), lambda other: F.struct(
        F.col("family").alias("task"), F.least("tile", other).alias("i"), F.greatest("tile", other).alias("j"))))
    placed = (families.join(total, "family").withColumn("tiles", tiles).withColumn("tile", tile)
              .select("id", "one", "copies", "tile", F.explode(pairs).alias("at")).select("id", "one", "copies", "tile", "at.*"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        tokens, at = shingle_sets(table.column("text"))
        one, copies, tile = (table.column(c).to_numpy() for c in ("one", "copies", "tile"))
        rows = np.flatnonzero((_fingerprints(tokens, at)[0] == one) & (np.diff(at) > 0))  # a repeated id may have other texts
        rows = rows[np.unique(one[rows], return_index=True)[1]]  # or the same text again
        i, j = table.column("i")[0].as_py(), table.column("j")[0].as_py()
        left = (tile[rows] == i) | (i < 0)
        found, links = [], np.zeros(len(rows), np.int64)
        if left.any() and (i == j or not left.all()):
            found, links = links_in([tokens[at[r]:at[r + 1]] for r in rows], copies[rows], left, percent)
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        sets, own = one[rows], np.flatnonzero(links)
        return pa.table({"a": np.concatenate([sets[own], sets[a]]), "b": pa.concat_arrays([pa.nulls(len(own), pa.int64()), pa.array(sets[b])]),
                         "links": np.append(links[own], np.zeros(len(a), np.int64))})

    # Most texts are in no family. A set of short hashes, bounded in size, keeps nearly all of these out of the shuffle.
    short = F.pmod(F.xxhash64("id"), F.lit(SHORT_HASHES))
    wanted = F.broadcast(families.select(short.alias("short")).distinct())
    texts = texts.join(wanted, short == F.col("short"), "left_semi")
    return texts.join(placed.hint("merge"), "id").groupBy("task", "i", "j").applyInArrow(compare, "a long, b long, links long")


def similar_groups(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   percent: int = 80) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles``, ``n_links`` (other rows it links with), ``component_id`` (the
    smallest id reachable by links) and ``set_id`` (equal for equal sets).

    Null and empty texts have no shingles and link with nothing. Rows without an id are returned with a null
    component and link with nothing. Other columns aren't read. Rows that repeat an id are judged each by its text.
    """
    folder = run_folder(spark, "similar-groups")
    send_small_batches(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = write_and_read(spark, texts.mapInArrow(
        _signatures, "id long, n_shingles long, one long, two long, bands array<long>"), f"{folder}/signatures")
    linkable = signed.where("id is not null and n_shingles > 0")
    classes = write_and_read(spark, linkable.groupBy("one", "two").agg(
        F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("n_shingles").alias("n_shingles"), F.min_by("bands", "id").alias("bands")),
        f"{folder}/classes")
    keys = classes.select("one", F.explode("bands").alias("key"))
    stars = write_and_read(spark, keys.groupBy("key").agg(F.min("one").alias("b"), F.count("*").alias("n"))
                           .where("n > 1").select("key", "b"), f"{folder}/stars")
    family = components(spark, keys.join(stars.hint("merge"), "key").where("one <> b").select(F.col("one").alias("a"), "b"))
    families = write_and_read(spark, classes.join(family, F.col("one") == F.col("node")).select(
        F.col("rep").alias("id"), "one", "copies", "n_shingles", F.col("component").alias("family")), f"{folder}/families")
    found = write_and_read(spark, family_links(spark, texts, families, percent), f"{folder}/links")
    counts = found.groupBy(F.col("a").alias("one")).agg(F.sum("links").alias("links"))
    named = name_groups(spark, classes.select("one", "two", "rep", "copies").join(counts, "one", "left"),
                        found.where("b is not null").select("a", "b"), "one", "rep", folder)
    groups = write_and_read(spark, named.select("one", "two", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"),
                            f"{folder}/groups")
    copies = (signed.where("id is not null").select("id", "n_shingles", "one", "two").join(groups, ["one", "two"], "left")
              .select("id", "n_shingles", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.when(F.col("n_shingles") > 0, F.col("component_id"))
                      .otherwise(F.col("id")).alias("component_id"), F.col("one").alias("set_id")))
    unnamed = signed.where("id is null").select("id", "n_shingles", F.lit(0).cast("long").alias("n_links"),
                                                F.lit(None).cast("long").alias("component_id"), F.col("one").alias("set_id"))
    return copies.unionByName(unnamed).withColumnRenamed("id", id_col)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """The rows of ``docs`` without those that :func:`similar_groups` links to a smaller id.

    Of rows that repeat an id and a set of shingles one stays. Rows without an id all stay.
    """
    groups = write_and_read(spark, similar_groups(spark, docs, id_col, text_col, percent), run_folder(spark, "similar-rows"))
    groups = groups.where(F.col(id_col).isNotNull())
    several = write_and_read(spark, groups.groupBy(id_col).count().where("count > 1").select(id_col), run_folder(spark, "similar-repeated"))
    copies = groups.join(several, id_col, "left_anti").where(F.col(id_col) != F.col("component_id")).select(id_col)
    judged = write_and_read(spark, copies.unionByName(several).select(F.col(id_col).alias("id")), run_folder(spark, "similar-ids"))
    rows = docs.select(F.col(id_col).alias("id"), F.struct(*[docs[c] for c in docs.columns]).alias("row"))
    # Most texts are no copies. A set of short hashes, bounded in size, lets nearly all of these pass without a shuffle.
    short = F.pmod(F.xxhash64(F.col("id").cast("long")), F.lit(SHORT_HASHES))
    marked = F.broadcast(judged.select(short.alias("short")).distinct())
    kept = rows.join(marked, short == F.col("short"), "left_anti").unionByName(
        rows.join(marked, short == F.col("short"), "left_semi").join(judged.hint("merge"), "id", "left_anti"))

    if several.isEmpty():
        return kept.select("row.*")

    @F.arrow_udf("long")
    def set_id(texts: pa.Array) -> pa.Array:
        return pa.array(_fingerprints(*shingle_sets(texts))[0])

    # An id that several rows share tells too little: these few rows are matched by their sets as well.
    heads = groups.join(several, id_col).where(F.col(id_col) == F.col("component_id")).select(F.col(id_col).alias("id"), "set_id").distinct()
    repeated = rows.join(several.select(F.col(id_col).alias("id")), "id", "left_semi").withColumn("set_id", set_id(F.col("row")[text_col]))
    repeated = repeated.join(heads, ["id", "set_id"], "left_semi").dropDuplicates(["id", "set_id"])
    return kept.select("row.*").unionByName(repeated.select("row.*"))
