import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, xxhash64

from stayline.llm import fuzzy_lines
from stayline.llm.fuzzy_lines import dedup_lines
from stayline.llm.gap_keys import generate_gap_keys
from stayline.llm.short_lines import find_short_line_links
from stayline.llm.simhash import compute_simhash_blocks, with_edit_verdict
from stayline.sources.tables import create_small_df
from stayline.sources.workspace import ScratchSpace
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    reference_connected_components,
    with_doc_ids,
    random_text,
)
from tests.support import collect_rows


def words_of(line):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower())


def are_similar(left, right, min_similarity):
    """Check similarity by computing the full Levenshtein distance matrix row by row."""
    right_chars = np.array(list(right), "U1")
    offsets = np.arange(len(right) + 1)
    row = offsets
    for i, char in enumerate(left, 1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (right_chars != char)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1] <= max(len(left), len(right)) * (1 - min_similarity) + 1e-9


def blocks_of(spark, lines):
    words_df = create_small_df(
        spark, enumerate(map(words_of, lines)), "no int, words array<string>"
    )
    return [
        row[1:]
        for row in sorted(compute_simhash_blocks(words_df, ["no"], "words").collect())
    ]


def brute_force_duplicate_lines(docs, min_similarity):
    locations_by_text = defaultdict(list)
    for doc_id, text in sorted(docs):
        for line_no, line in enumerate((text or "").split("\n")):
            locations_by_text[" ".join(words_of(line))].append((doc_id, line_no))
    locations_by_text.pop("", None)
    edges = [
        (locations_by_text[a][0], locations_by_text[b][0])
        for a, b in combinations(sorted(locations_by_text, key=len), 2)
        if len(a) >= len(b) * min_similarity - 1 and are_similar(a, b, min_similarity)
    ]
    canonical = set(
        reference_connected_components(
            (locations[0] for locations in locations_by_text.values()), edges
        ).values()
    )
    return sorted(
        location
        for locations in locations_by_text.values()
        for location in locations
        if location not in canonical
    )


def test_simhash_bits_match_majority_vote_for_any_line_length(spark):
    lines = [
        "one",
        "one two",
        random_text(1, 30),
        random_text(2, 31),
        " ".join(map(str, range(400_000))),
    ]
    for line, blocks in zip(lines, blocks_of(spark, lines)):
        words_df = create_small_df(
            spark, [(word,) for word in words_of(line)], "word string"
        )
        features_df = words_df.select(
            F.hash("word").bitwiseAND(2**15 - 1).alias("feature")
        ).distinct()
        feature_hashes = features_df.select(
            *(xxhash64("feature", lit(i)) for i in range(3))
        ).collect()
        bit_counts = np.unpackbits(
            np.array(feature_hashes, ">i8").view(np.uint8), axis=1
        ).sum(axis=0)
        assert (
            tuple(np.packbits(2 * bit_counts > len(feature_hashes)).view(">i4"))
            == blocks
        )


def test_fast_paths_match_full_edit_distance(spark):
    rng = random.Random(0)
    long_text = random_text(1, 300)
    pairs = [
        tuple(
            " ".join("".join(rng.choices("ab ", k=12)).split()) or "a" for _ in range(2)
        )
        for _ in range(400)
    ]
    pairs += [
        (long_text, f"new {long_text}"),
        (long_text, random_text(2, 300)),
        (long_text, f"{random_text(3, 40)} {long_text}"),
    ]
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    for min_similarity in (0.5, 0.8):
        rows = with_edit_verdict(pairs_df, "one", "other", min_similarity).collect()
        assert [row.is_similar for row in rows] == [
            are_similar(*pair, min_similarity) for pair in pairs
        ]


@pytest.mark.parametrize("least", [0.8, 0.97])
def test_dedup_with_pivot_and_residual_pairs_matches_brute_force(
    spark, monkeypatch, no_broadcast, least
):
    monkeypatch.setattr(fuzzy_lines, "LINES_PER_SALT", 4)
    base_text = random_text(1, 70)
    words = random_text(2, 40).split()
    # Rotations of a line share a SimHash, but only nearby ones are similar, forming a chain within one bucket.
    lines = [
        *(replace_random_words(base_text, seed, 1 + seed % 3) for seed in range(50)),
        *(
            " ".join(words[shift:] + words[:shift])
            for shift in (0, 2, 4, 6, 8, 20, 22, 30)
        ),
        *(random_text(seed, 12) for seed in range(10, 90)),
        *(
            replace_random_words(random_text(3, 3 + seed // 3), seed, seed % 3)
            for seed in range(75)
        ),
        *["Subscribe now!", "subscribe  NOW", "---", ""] * 15,
    ]
    random.Random(0).shuffle(lines)
    docs = with_doc_ids(
        "\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)
    )
    result = collect_rows(dedup_lines(create_documents_df(spark, docs), least))
    removed = sorted(
        (row["doc_id"], line_no) for row in result for line_no in row["removed_lines"]
    )
    assert removed == brute_force_duplicate_lines(docs, least)
    for row in result:
        original_lines = row["document"]["text"].split("\n")
        remaining_lines = [
            line
            for line_no, line in enumerate(original_lines)
            if line_no not in row["removed_lines"]
        ]
        assert (row["text"], row["n_lines"]) == (
            "\n".join(remaining_lines),
            len(original_lines),
        )


def test_detects_all_single_word_edits_and_most_scattered_edits(spark):
    def generate_variants(num_words, pos):
        for edit_type, (inserted, num_deleted) in enumerate(
            [(["x"], 1), (["x"], 0), ([], 1)]
        ):
            rng = random.Random(f"{num_words} {pos} {edit_type}")
            words = [f"{rng.getrandbits(20):05x}" for _ in range(num_words)]
            yield "\n".join(
                map(
                    " ".join,
                    (words, words[:pos] + inserted + words[pos + num_deleted :]),
                )
            )

    word_counts = [*range(6, 14), 22, 23, 24, 25, 47, 48, 80, 95, 96]
    single_edits = [
        text
        for num_words in word_counts
        for pos in range(num_words)
        for text in generate_variants(num_words, pos)
    ]
    scattered_edits = [
        f"{random_text(seed, 300)}\n{replace_random_words(random_text(seed, 300), seed, 2)}"
        for seed in range(200)
    ]
    result = collect_rows(
        dedup_lines(
            create_documents_df(spark, with_doc_ids(single_edits + scattered_edits))
        ).orderBy("doc_id")
    )
    removed = [row["removed_lines"] for row in result]
    assert removed[: len(single_edits)] == [[1]] * len(single_edits)
    scattered_removed = removed[len(single_edits) :]
    assert (
        scattered_removed.count([1]) > 140
        and scattered_removed.count([1]) + scattered_removed.count([]) == 200
    )


def test_lines_with_many_edits_are_removed_iff_similar(spark):
    def generate_pairs(seed, num_words):
        first, second, third = (
            random_text(3 * seed + edit_type, num_words) for edit_type in range(3)
        )
        yield first, replace_random_words(
            first, seed, max(2, num_words * (1 + seed % 4) // 20)
        )
        yield second, " ".join(
            word for pos, word in enumerate(second.split()) if pos % 7
        )
        yield third, "".join(
            "x" if pos % 29 == 3 else char for pos, char in enumerate(third)
        )

    word_counts = [12, 20, 30, 50, 80, 200] * 12
    pairs = [
        pair
        for seed, num_words in enumerate(word_counts)
        for pair in generate_pairs(seed, num_words)
    ]
    expected = [[1] if are_similar(*pair, 0.8) else [] for pair in pairs]
    docs_df = create_documents_df(spark, with_doc_ids(map("\n".join, pairs)))
    assert [
        row["removed_lines"]
        for row in collect_rows(dedup_lines(docs_df).orderBy("doc_id"))
    ] == expected
    assert 150 < expected.count([1]) < len(pairs)


def test_deduplicates_short_lines_with_typo_in_long_word(spark):
    # The lines and misspellings are synthetic test data.
    texts = [
        "subscribe to our newsletter\nsubscribe to our newsleter",
        "Impressum\nImpresum",
    ]
    rng = random.Random(0)
    for length in range(5, 70):
        for inserted, num_deleted in [("0", 1), ("0", 0), ("", 1)]:
            word = "".join(rng.choices("abcdefghijklmnopé漢", k=length))
            pos = rng.randrange(length)
            texts.append(f"{word}\n{word[:pos]}{inserted}{word[pos + num_deleted :]}")
    result = collect_rows(dedup_lines(create_documents_df(spark, with_doc_ids(texts))))
    assert [row["removed_lines"] for row in result] == [[1]] * len(texts)


@pytest.mark.parametrize("least", [0, 0.6, 0.8])
def test_short_line_links_match_brute_force_across_components(spark, least):
    rng = random.Random(0)
    unique_texts = {
        "".join(rng.choices("abé𠀀", [12, 3, 1, 1], k=1 + i % 39)) for i in range(120)
    }
    texts = sorted(unique_texts)
    rows = [
        (line_id, text, len(text), line_id % 5) for line_id, text in enumerate(texts)
    ]
    lines_df = create_small_df(
        spark, rows, "line long, text string, chars int, component long"
    )
    with ScratchSpace(spark, "trial") as scratch:
        actual = {
            tuple(sorted(pair))
            for pair in find_short_line_links(lines_df, least, scratch).collect()
        }
    cross_component_pairs = [
        (a, b) for a, b in combinations(range(len(texts)), 2) if (a - b) % 5
    ]
    assert actual and actual == {
        (a, b)
        for a, b in cross_component_pairs
        if are_similar(texts[a], texts[b], least)
    }


def test_templated_lines_share_gap_key_only_if_variable_part_is_short(spark):
    def get_max_bucket_size(num_digits):
        texts = [
            f"your order {order_id:0{num_digits}} has left our warehouse today"
            for order_id in range(100)
        ]
        lines_df = create_small_df(spark, enumerate(texts), "line long, text string")
        return (
            generate_gap_keys(lines_df, 0.8)
            .groupBy("bucket")
            .count()
            .agg(F.max("count"))
            .first()[0]
        )

    assert (get_max_bucket_size(4), get_max_bucket_size(32)) == (100, 1)


def test_shared_boilerplate_does_not_inflate_candidate_pairs(spark, monkeypatch):
    def spy_edit_verdict(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return with_edit_verdict(pairs_df, *args)

    pair_counts = []
    monkeypatch.setattr(fuzzy_lines, "with_edit_verdict", spy_edit_verdict)
    # The phrase is synthetic test data.
    boilerplate = "as we have told our readers on many an earlier occasion"
    lines = [f"{boilerplate} {random_text(seed, 70)}" for seed in range(300)]
    lines += [
        replace_random_words(line, seed, 6) for seed, line in enumerate(lines[:20])
    ]
    result = collect_rows(
        dedup_lines(create_documents_df(spark, with_doc_ids(lines))).orderBy("doc_id")
    )
    assert [row["removed_lines"] for row in result] == [[]] * 300 + [[0]] * 20
    assert sum(pair_counts) < len(lines)


def find_unmatched_pairs(spark, members):
    schema = "line long, bucket long, at int, chars int, component long, size long, pivot long"
    matched_df = create_small_df(spark, [], "line long, pivot long")
    with ScratchSpace(spark, "trial") as scratch:
        pairs_df = fuzzy_lines._find_residual_pairs(
            create_small_df(spark, members, schema), matched_df, 0.8, scratch
        )
        return sorted((other, line) for line, other in pairs_df.collect())


def test_lines_sharing_multiple_keys_are_paired_once(spark):
    members = [
        (line_id, bucket, line_id + bucket, 500, line_id, 30, -1)
        for line_id in range(30)
        for bucket in range(20)
    ]
    assert find_unmatched_pairs(spark, members) == list(combinations(range(30), 2))


def test_residual_pairs_cover_all_eligible_pairs_in_each_bucket(spark):
    def is_candidate_pair(left, right):
        shift = 0 if None in (left[2], right[2]) else left[2] - right[2]
        return left[1] == right[1] and left[4] != right[4] and 2 * abs(shift) <= 20

    rng = random.Random(0)
    members = [
        (
            line_id,
            bucket,
            rng.choice([None, *[0, 8, 40, 80] * 3]),
            100,
            max(line_id, 30),
            50 + bucket // 2,
            -1,
        )
        for line_id in range(120)
        for bucket in rng.sample(range(6), 3)
    ]
    expected = {
        (a[0], b[0]) for a, b in combinations(members, 2) if is_candidate_pair(a, b)
    }
    assert set(find_unmatched_pairs(spark, members)) == expected


def test_similarity_with_deleted_and_moved_words_matches_full_edit_distance(spark):
    def make_variant(seed):
        rng = random.Random(seed)
        words = [word for word in random_text(seed, 24).split() if rng.random() > 0.12]
        words.insert(rng.randrange(len(words)), words.pop(rng.randrange(len(words))))
        return " ".join(words)

    pairs = [(random_text(seed, 24), make_variant(seed)) for seed in range(300)]
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    actual = [
        row.is_similar
        for row in with_edit_verdict(pairs_df, "one", "other", 0.8).collect()
    ]
    assert actual == [are_similar(*pair, 0.8) for pair in pairs]
    assert 50 < sum(actual) < 250


def test_similarity_of_long_lines_split_at_shared_words_matches_full_edit_distance(
    spark,
):
    def make_variant(seed):
        rng = random.Random(seed)
        return " ".join(
            word for word in random_text(seed, 200).split() if rng.random() > 0.19
        )

    pairs = [
        (random_text(seed, 200), replace_random_words(make_variant(seed), seed, 3))
        for seed in range(30)
    ]
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    actual = [
        row.is_similar
        for row in with_edit_verdict(pairs_df, "one", "other", 0.8).collect()
    ]
    assert actual == [are_similar(*pair, 0.8) for pair in pairs]
    assert 0 < sum(actual) < 30 and min(len(left) for left, _ in pairs) > 768


def test_lines_with_shared_passage_skip_full_edit_distance(spark, monkeypatch):
    def embed_passage(seed, prefix_length):
        return f"{random_text(seed, 99)[:prefix_length]} {passage} {random_text(seed + 1, 99)[: 400 - prefix_length]}"

    passage = random_text(0, 99)[:400]
    dissimilar_pairs = [
        (embed_passage(4 * pos + 1, pos), embed_passage(4 * pos + 3, pos))
        for pos in (10, 50, 350, 390)
    ]
    similar_pairs = [
        (line, f"{line[30:500]}{line[530:]}") for line, _ in dissimilar_pairs
    ]
    monkeypatch.setattr(F, "call_function", lambda *_: lit(None).cast("int"))
    pairs_df = create_small_df(
        spark, dissimilar_pairs + similar_pairs, "one string, other string"
    )
    actual = [
        row.is_similar
        for row in with_edit_verdict(pairs_df, "one", "other", 0.8).collect()
    ]
    assert (
        actual
        == [are_similar(*pair, 0.8) for pair in dissimilar_pairs + similar_pairs]
        == [False] * 4 + [True] * 4
    )


@pytest.mark.parametrize("least", [0, 0.6, 0.8, 1])
def test_similarity_with_replaced_substrings_matches_full_edit_distance(spark, least):
    def make_pair(seed):
        rng = random.Random(seed)
        periodic_text = (
            "".join(rng.choices("aé𠀀 ", [9, 1, 1, 2], k=rng.randrange(1, 40))) * 12
        )
        original = edited = (
            periodic_text
            if seed % 3 == 0
            else random_text(seed, 320 if seed < 20 else seed // 5)
        )
        for i in range(seed % 4):
            pos, num_deleted, num_inserted = (
                rng.randrange(1 + len(edited) // divisor) for divisor in (1, 3, 3)
            )
            edited = (
                edited[:pos]
                + random_text(1000 + seed + i, 200)[:num_inserted]
                + edited[pos + num_deleted :]
            )
        return original, edited

    pairs = [
        *map(make_pair, range(400)),
        ("", ""),
        ("", random_text(0, 30)),
        (random_text(0, 30), ""),
    ]
    pairs_df = create_small_df(spark, pairs, "one string, other string")
    actual = [
        row.is_similar
        for row in with_edit_verdict(pairs_df, "one", "other", least).collect()
    ]
    assert actual == [are_similar(*pair, least) for pair in pairs]


def test_multi_pass_key_shuffle_preserves_all_shared_buckets(spark, monkeypatch):
    def spy_bucket_members(keys_df):
        key_counts.append(keys_df.count())
        return original_bucket_members(keys_df)

    key_counts = []
    original_bucket_members = fuzzy_lines._bucket_members
    monkeypatch.setattr(fuzzy_lines, "_bucket_members", spy_bucket_members)
    monkeypatch.setattr(fuzzy_lines, "KEYS_PER_PASS", 100)
    keys_df = spark.range(1000).selectExpr("id AS line", "xxhash64(id % 700) AS bucket")
    with ScratchSpace(spark, "trial") as scratch:
        members = (
            fuzzy_lines._materialize_shared_keys(keys_df, scratch)
            .select("line", "pivot", "size")
            .collect()
        )
    assert sorted(members) == [
        (line_id, line_id % 700, 2) for line_id in range(1000) if line_id % 700 < 300
    ]
    assert sum(key_counts) == 1000 and max(key_counts) < 400


def test_handles_edge_case_documents(spark):
    duplicate_docs = [
        (20, "ONE!\r\n\n***\nfresh\nfresh"),
        (21, EDGE_CASE_TEXTS[-1]),
        (3, "one"),
        (None, "one"),
    ]
    result = collect_rows(
        dedup_lines(
            create_documents_df(
                spark, [*with_doc_ids(EDGE_CASE_TEXTS), *duplicate_docs]
            )
        )
    )
    expected = dict(with_doc_ids(EDGE_CASE_TEXTS)) | {
        20: "\n***\nfresh",
        21: "",
        None: "one",
    }
    assert len(result) == len(expected)
    assert {row["doc_id"]: row["text"] for row in result} == expected
    assert all(row["document"]["lines"] == "lines" for row in result)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(dedup_lines(create_documents_df(spark, []))) == []
