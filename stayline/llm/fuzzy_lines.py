"""Remove exact and near-duplicate lines across a corpus, without Python UDFs.

Exact duplicates are collapsed by digest. Distinct lines become candidates if they share a SimHash
block, differ only in one short gap, or share a piece key. Candidates are linked once verified by
edit similarity. Short lines also go through an exact similarity join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    array_size,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    regexp_replace,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
    xxhash64,
)

from stayline.llm.components import connected_components
from stayline.llm.corpus import select_id_and_text, deduplicate_by_id
from stayline.llm.gap_keys import END_KEY_COLUMNS, end_keys, generate_gap_keys
from stayline.llm.jvm_memory import release_jvm_memory
from stayline.llm.piece_keys import (
    MIN_KEYED_CHARS,
    generate_piece_keys,
    drop_spare_keys,
)
from stayline.llm.short_lines import find_short_line_links
from stayline.llm.simhash import (
    BLOCK_COLUMNS,
    allowed_edits,
    compute_simhash_blocks,
    with_edit_verdict,
)
from stayline.operators.balance import shuffle_partitions
from stayline.operators.joins import LookupTable, semi_join
from stayline.operators.reshape import union_all
from stayline.sources.workspace import ScratchSpace, short_lived

LINES_PER_SALT = 1024
KEYS_PER_PASS = 10_000_000

_MOST_PASSES = 4
# A piece key is rare if it occurs in at most this many lines.
_RARE_LINES = 8
# A 64-bit digest is enough to distinguish similar lines. Dissimilar lines are far more numerous,
# so two SimHash blocks add another 64 bits to avoid collisions among them.
_DIGEST = ["digest", *BLOCK_COLUMNS[:2]]
_PLACE = ["doc_id", "line_no"]


def dedup_lines(docs: DataFrame, min_similarity: float = 0.8) -> DataFrame:
    """Keep the first line, by ``doc_id`` and line number, of each cluster of similar lines.

    Text is split on line feeds. For comparison, each line is lower-cased and reduced to its runs of
    letters and digits, separated by single spaces. Lines with no letters or digits are always kept,
    and kept lines are not modified. Two lines are candidates if their 192-bit SimHashes match in
    one of six blocks, or if they share a key from ``generate_gap_keys`` or ``generate_piece_keys``.
    Candidates with an edit similarity of at least ``min_similarity`` are linked, and the connected
    components form the clusters. A pair can be missed if its edits leave almost no span of 10 to 20
    characters intact, unless both lines are shorter than 40 characters.

    A null text stays null. Rows with the same id are deduplicated, keeping the greatest text. Rows
    with a null id are excluded from matching and pass through unchanged.

    Returns:
        One row per document: ``doc_id``, the remaining ``text``, the original ``n_lines``, the
        sorted 0-based ``removed_lines``, and the full input row as ``document``.
    """
    if not 0 <= min_similarity <= 1:
        raise ValueError("min_similarity must be from 0 to 1")
    docs = deduplicate_by_id(docs)
    duplicates = _find_duplicate_lines(
        select_id_and_text(docs).where("doc_id IS NOT NULL"), min_similarity
    )
    nested_docs = docs.select(struct("*").alias("document"), col("doc_id").cast("long"))
    annotated = duplicates.join_to(nested_docs, "left").select(
        "document",
        split("document.text", "\n").alias("lines"),
        coalesce("line_nos", array()).alias("removed_lines"),
    )
    kept_line_nos = array_except(
        sequence(lit(0), array_size("lines") - 1), "removed_lines"
    )
    return annotated.select(
        "document.doc_id",
        array_join(
            transform(kept_line_nos, lambda line_no: col("lines")[line_no]), "\n"
        ).alias("text"),
        coalesce(array_size("lines"), lit(0)).alias("n_lines"),
        "removed_lines",
        "document",
    )


def _words(line: Column | str) -> Column:
    return array_remove(split(_normalize_chars(line), " "), "")


def _normalize_chars(line: Column | str) -> Column:
    """Lower-case the line and replace each non-word character with a space."""
    # Matching the few non-word characters is cheaper than matching every word, and the explicit
    # a-z range avoids a Unicode table lookup.
    return regexp_replace(lower(line), r"[^a-z \p{L}\p{M}\p{N}]", " ")


def _find_duplicate_lines(docs: DataFrame, min_similarity: float) -> LookupTable:
    """Return the ``line_nos`` to remove for each ``doc_id`` that has duplicate lines."""
    release_jvm_memory(docs.sparkSession)
    with ScratchSpace(docs.sparkSession, "lines") as scratch:
        exact_duplicates, texts, hash_members = _split_exact_duplicates(docs, scratch)
        with short_lived(docs.sparkSession):
            members, pairs = _generate_candidates(
                hash_members, texts, min_similarity, scratch
            )
            links = _find_links(members, pairs, texts, min_similarity, scratch)
        components = connected_components(links, scratch)

        clustered = components.toDF("line", "component").join(
            texts.select("line", "first"), "line"
        )
        canonical_lines = scratch.store(
            clustered.groupBy("component").agg(F.min("first").alias("first"))
        )
        near_duplicates = clustered.join(canonical_lines, "first", "left_anti").select(
            "first.*"
        )
        by_doc = exact_duplicates.union(near_duplicates).groupBy("doc_id")
        line_nos = sort_array(collect_list("line_no")).alias("line_nos")
        return LookupTable(by_doc.agg(line_nos), ["doc_id"])


def _split_exact_duplicates(
    docs: DataFrame, scratch: ScratchSpace
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return exact duplicate positions, distinct texts, and members of block and end-key buckets.

    The line hashes are only needed here, so they are deleted to free space before the search.
    """
    with ScratchSpace(docs.sparkSession, "hashes") as hash_scratch, short_lived(
        docs.sparkSession
    ):
        with ScratchSpace(docs.sparkSession, "places") as position_scratch:
            lines = position_scratch.store(_hash_lines(docs))
            distinct_lines = lines.groupBy(
                "digest", *BLOCK_COLUMNS, *END_KEY_COLUMNS
            ).agg(
                F.min(struct(*_PLACE)).alias("first"), count("*").alias("occurrences")
            )
            distinct_lines = hash_scratch.store(
                distinct_lines.withColumn("line", monotonically_increasing_id())
            )
            repeated_lines = distinct_lines.where("occurrences > 1").select(
                *_DIGEST, "first"
            )
            later_occurrences = lines.join(repeated_lines, _DIGEST).where(
                struct(*_PLACE) != col("first")
            )
            exact_duplicates = scratch.store(later_occurrences.select(*_PLACE))
        hash_members = scratch.store(
            _bucket_members(_bucket_by_block_and_end_keys(distinct_lines))
        )
        return (
            exact_duplicates,
            scratch.store(_with_text(distinct_lines, docs)),
            hash_members,
        )


def _hash_lines(docs: DataFrame) -> DataFrame:
    """Compute the position, digest, end keys and SimHash of every line that contains a word."""
    # Repartitioning the documents by id is cheaper than shuffling each line's SimHash vote counts.
    repartitioned = docs.repartition(shuffle_partitions(docs.sparkSession), "doc_id")
    lines = repartitioned.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    key_columns = {"digest": xxhash64("words"), **end_keys("words")}
    tokenized = lines.select(*_PLACE, _words("line").alias("words")).withColumns(
        key_columns
    )
    return compute_simhash_blocks(tokenized, [*_PLACE, *key_columns], "words")


def _generate_candidates(
    hash_members: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
) -> tuple[DataFrame, DataFrame]:
    """Return the members of block, gap and common-piece buckets, and pairs sharing a rare piece."""
    spark = texts.sparkSession
    block_members = hash_members.where("is_block").drop("is_block")
    gap_members = _materialize_shared_keys(
        generate_gap_keys(semi_join(texts, hash_members, ["line"]), min_similarity),
        scratch,
    )
    with ScratchSpace(spark, "pieces") as piece_scratch:
        shared_keys = union_all(
            _materialize_shared_keys(keys, piece_scratch).withColumn(
                "length_class", lit(length_class)
            )
            for length_class, keys in enumerate(
                generate_piece_keys(texts, min_similarity)
            )
        )
        is_rare = col("size") <= _RARE_LINES
        rare_keys = shared_keys.where(is_rare).select("bucket", "line", "chars", "at")
        candidates = rare_keys.join(
            rare_keys.toDF("bucket", "other", "other_chars", "other_at"), "bucket"
        )
        candidates = candidates.where("line > other").where(
            _is_within_edit_budget(min_similarity, col("at") - col("other_at"))
        )
        pairs = scratch.store(candidates.select("line", "other").distinct())
        common_keys = drop_spare_keys(shared_keys.where(~is_rare)).select(
            "line", "bucket", "at"
        )
        piece_members = _materialize_shared_keys(common_keys, scratch)
    return (
        block_members.unionByName(gap_members).unionByName(
            piece_members, allowMissingColumns=True
        ),
        pairs,
    )


def _materialize_shared_keys(keys: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Materialize ``_bucket_members`` for the keys. Most occur in only one line and are dropped."""
    with ScratchSpace(keys.sparkSession, "keys") as key_scratch, short_lived(
        keys.sparkSession
    ):
        keys = key_scratch.store(keys)
        # Shuffling a large key set in one pass would take more space than the source texts.
        num_passes = min(1 + keys.count() // KEYS_PER_PASS, _MOST_PASSES)
        shards = (
            keys.where(pmod("bucket", num_passes) == i) for i in range(num_passes)
        )
        return union_all(scratch.store(_bucket_members(shard)) for shard in shards)


def _is_within_edit_budget(min_similarity: float, shift: Column) -> Column:
    """Check that the edit budget covers a shared piece's ``shift`` and the remaining length gap.

    Line lengths are read from ``chars`` and ``other_chars``. A null shift is unconstrained.
    """
    prefix_diff = coalesce(shift, lit(0))
    length_diff = col("chars") - col("other_chars")
    max_edits = allowed_edits(greatest("chars", "other_chars"), min_similarity)
    return F.abs(prefix_diff) + F.abs(length_diff - prefix_diff) <= max_edits


def _bucket_by_block_and_end_keys(distinct_lines: DataFrame) -> DataFrame:
    """Assign each ``line`` a ``bucket`` per SimHash block and end key, flagged by ``is_block``."""
    block_keys = [
        col(block).cast("long") * len(BLOCK_COLUMNS) + i
        for i, block in enumerate(BLOCK_COLUMNS)
    ]
    entries = distinct_lines.select(
        "line", posexplode(array(*block_keys, *END_KEY_COLUMNS)).alias("no", "bucket")
    )
    is_block = (col("no") < len(BLOCK_COLUMNS)).alias("is_block")
    return entries.where("bucket IS NOT NULL").select("line", "bucket", is_block)


def _bucket_members(entries: DataFrame) -> DataFrame:
    """Keep the entries of buckets with multiple members, adding their ``pivot`` and ``size``."""
    release_jvm_memory(entries.sparkSession)
    buckets = entries.groupBy("bucket").agg(
        F.min("line").alias("pivot"), count("*").alias("size")
    )
    return LookupTable(buckets.where("size > 1"), ["bucket"]).join_to(entries)


def _with_text(distinct_lines: DataFrame, docs: DataFrame) -> DataFrame:
    """Add each line's normalized ``text`` and length in ``chars``, splitting each document once."""
    by_doc = distinct_lines.groupBy(col("first.doc_id").alias("doc_id"))
    line_refs = by_doc.agg(collect_list(struct("line", "first")).alias("wanted"))
    joined = docs.join(line_refs.hint("shuffle_hash"), "doc_id")
    exploded = joined.withColumn("lines", split("text", "\n")).select(
        inline("wanted"), "lines"
    )
    text = trim(
        regexp_replace(_normalize_chars(col("lines")[col("first.line_no")]), "  +", " ")
    )
    texts = exploded.select("line", "first", text.alias("text"))
    return texts.withColumn("chars", length("text"))


def _with_component(lines: DataFrame, components: DataFrame) -> DataFrame:
    """Add each line's ``component``, defaulting to the line's own id if it has none."""
    labelled = lines.join(components.toDF("line", "component"), "line", "left")
    return labelled.withColumn("component", coalesce("component", "line"))


def _find_links(
    members: DataFrame,
    candidate_pairs: DataFrame,
    texts: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Find links giving the same components as verifying all candidate and in-bucket pairs.

    Lines too short for piece keys are treated as one extra bucket with a dedicated join. Each
    member is first compared with its bucket's pivot. Members that match are connected through the
    pivot and need not be compared with each other. Only unmatched members are compared with the
    rest, skipping pairs that pivots in other buckets already connect and pairs whose lengths or
    piece offsets differ too much.
    """

    @short_lived(texts.sparkSession)
    def verify_pairs(pairs: DataFrame) -> DataFrame:
        pairs = scratch.store(pairs.distinct())
        release_jvm_memory(texts.sparkSession)
        line_ids = pairs.select(explode(array("line", "other")).alias("line"))
        text_lookup = LookupTable(
            semi_join(texts.select("line", "text"), line_ids, ["line"]), ["line"]
        )
        # The pairs are small but expensive to verify, and Spark would run them in a single task.
        repartitioned = pairs.repartition(
            shuffle_partitions(texts.sparkSession), "line", "other"
        )
        with_other_text = text_lookup.join_to(
            repartitioned.toDF("other", "line")
        ).select("other", "line", "text")
        with_both_texts = text_lookup.join_to(
            with_other_text.toDF("line", "other", "other_text")
        )
        compared = with_edit_verdict(
            with_both_texts, "text", "other_text", min_similarity
        )
        results = scratch.store(compared.select("line", "other", "is_similar"))
        return results.where("is_similar").drop("is_similar")

    lengths = texts.select("line", "chars")
    non_pivots = members.where("line != pivot")
    pivot_pairs = (
        non_pivots.select("line", col("pivot").alias("other"))
        .distinct()
        .join(lengths, "line")
    )
    pivot_pairs = pivot_pairs.join(lengths.toDF("other", "other_chars"), "other")
    pivot_pairs = pivot_pairs.where(_is_within_edit_budget(min_similarity, lit(0)))
    initial_links = verify_pairs(
        pivot_pairs.select("line", "other").union(candidate_pairs)
    )
    components = connected_components(initial_links, scratch)

    residual_members = non_pivots.where("size > 2").join(
        _with_component(lengths, components), "line"
    )
    pairs = _find_residual_pairs(
        residual_members, initial_links.toDF("line", "pivot"), min_similarity, scratch
    )
    links = verify_pairs(pairs).union(components)
    short_texts = texts.where(col("chars") < MIN_KEYED_CHARS).drop("first")
    return links.union(
        scratch.store(
            find_short_line_links(
                _with_component(short_texts, components), min_similarity, scratch
            )
        )
    )


def _find_residual_pairs(
    members: DataFrame,
    pivot_matches: DataFrame,
    min_similarity: float,
    scratch: ScratchSpace,
) -> DataFrame:
    """Pair unconnected lines in a bucket within the edit budget, unless both matched its pivot.

    A bucket's largest component and largest subgroup (``clan``) are never self-joined: ``side`` is
    a bitmask of membership in those two, and only rows with disjoint masks are joined.
    """
    flagged = members.join(
        pivot_matches.withColumn("is_matched", lit(True)), ["line", "pivot"], "left"
    )
    members = scratch.store(_with_subgroup(flagged.fillna(False, "is_matched")))
    with_mask = members.withColumn("side", lit(0))
    for bit, group_col in [(1, "component"), (2, "clan")]:
        group_sizes = members.groupBy("bucket", group_col).agg(
            count(group_col).alias("count")
        )
        largest_groups = (
            group_sizes.where("count > 1")
            .groupBy("bucket")
            .agg(max_by(group_col, "count").alias("top"))
        )
        mask = col("side") + when(col(group_col) == col("top"), bit).otherwise(0)
        with_mask = (
            LookupTable(largest_groups, ["bucket"])
            .join_to(with_mask, "left")
            .withColumn("side", mask)
            .drop("top")
        )
    with_mask = scratch.store(with_mask).withColumn(
        "salts", ceil(col("size") / LINES_PER_SALT)
    )

    disjoint_masks = F.filter(
        lit([0, 1, 2, 3]), lambda mask: mask.bitwiseAND(col("side")) == 0
    )
    unmatched = with_mask.where("NOT is_matched").withColumn(
        "side", explode(disjoint_masks)
    )
    unmatched = unmatched.select(
        "bucket",
        "side",
        col("line").alias("other"),
        *(
            col(name).alias(f"other_{name}")
            for name in ("chars", "at", "component", "clan")
        ),
        explode(sequence(lit(0), col("salts") - 1)).alias("salt"),
    )
    salted = with_mask.withColumn("salt", pmod(xxhash64("line"), "salts"))
    candidates = (
        salted.join(unmatched, ["bucket", "salt", "side"])
        .where("component != other_component AND (is_matched OR line > other)")
        .where("(clan = other_clan) IS NOT TRUE")
        .where(_is_within_edit_budget(min_similarity, col("at") - col("other_at")))
    )
    return candidates.select(greatest("line", "other"), least("line", "other")).toDF(
        "line", "other"
    )


def _with_subgroup(members: DataFrame) -> DataFrame:
    """Add a subgroup id, ``clan``, shared by members whose comparison another bucket covers.

    Lines with a common passage share dozens of buckets. If they have the same largest bucket, at
    the same text offset relative to the current one, they only need to be compared there.
    """
    sort_key = struct("size", "bucket", "at")
    with_largest_bucket = members.withColumn(
        "lead", F.max(sort_key).over(Window.partitionBy("line"))
    )
    is_covered = expr("bucket != lead.bucket AND (lead.at IS NULL OR at IS NOT NULL)")
    subgroup_id = when(is_covered, xxhash64("lead.bucket", col("at") - col("lead.at")))
    return with_largest_bucket.withColumn("clan", subgroup_id).drop("lead")
