"""Exact Jaccard self-join on word shingles, based on PPJoin+ (Xiao et al., 2008), and near-duplicate clustering.

When every set is sorted by ascending shingle frequency, two similar sets must share a shingle within short prefixes.

1. Shingles unique to one text sort first and cannot match. Texts whose entire prefix is unique are pruned early,
   so most of a corpus skips the later steps. Exact duplicates are collapsed into one node.
2. The remaining sets are sorted by shingle frequency and joined on their prefix shingles, using the length and
   positional filters. Each posting carries a parity bitmap of its set (Sandes, Teodoro and Melo, 2020), which
   prunes most pairs of pages built from the same template during the join. Long posting lists are split into
   tiles to distribute their pairs across tasks.
3. Each remaining candidate pair goes through the suffix filter and is verified once.

Text is split on ASCII whitespace and A-Z is lowercased. Shingles are compared by hash.

Edge cases: a text with fewer words than the shingle width is a single shingle. A null or blank text has no
shingles and never matches, not even an identical text. Rows with a duplicate id are each evaluated on their own
text. Null ids sort last, so a group's id is null only if it has no other id. The threshold is inclusive.
A very long text is still one set, and empty input produces empty output.
Added columns replace input columns of the same name.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wearline.functions.sql import array
from wearline.llm.components import connected_components
from wearline.llm.frames import (
    FACTS,
    KEY,
    Stage,
    join_facts,
    scratch_tables,
    materialize,
)
from wearline.llm.kernels.shingles import overlaps, shingle_sets
from wearline.operators.joins import join_skewed

_HAS_WORDS = r"coalesce(text RLIKE r'\S', false)"

# One index per long in a parity bitmap. The filter is effective for allowed differences up to about a third of its bits.
_PARITY_WORD_INDEXES = range(8)
# Approximate limit on the groups, or members of a group, that one task compares a posting with.
_TILE_SIZE = 1024


@dataclass(frozen=True)
class SimilarityRule:
    """Two texts match if the Jaccard similarity of their sets of `width`-word shingles is at least `threshold`."""

    width: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                f"Shingles need a word, and the threshold must be above 0 and at most 1: {self}"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as (numerator, denominator). Integer arithmetic keeps every filter exact."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    def prefix_length(self, size: str) -> str:
        """Return SQL for the length of the prefix that must share a shingle with every matching set."""
        p, q = self.ratio
        return f"({size} * {q - p} div {q} + 1)"

    def needed_overlap(self, size_a: str, size_b: str) -> str:
        """Return SQL for the minimum number of shingles that two sets must share to match."""
        p, q = self.ratio
        return f"((({size_a} + {size_b}) * {p} + {p + q - 1}) div {p + q})"

    def reach(self, size: str, place: str) -> str:
        """Return SQL for the maximum size of a matching set, given no shared shingles before position `place`.

        At position 0 this is the length filter. At later positions the positional filter tightens the bound.
        """
        p, q = self.ratio
        return f"(({size} - {place}) * {p + q} div {p} - {size})"


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> tuple[DataFrame, DataFrame]:
    """Return similar pairs of distinct texts as (text_id_a, text_id_b, jaccard), and the documents with their text_id.

    A text_id is the smallest doc_id among exact duplicates. A group of n near-duplicates yields about n^2/2 pairs,
    so use `assign_near_duplicate_groups` if only the groups are needed.
    """
    with scratch_tables() as stage:
        texts = _distinct_texts(docs, similarity, stage)
        sets = stage(_sort_shingles_by_frequency(texts, similarity))
        postings = _prefix_postings(sets, similarity).withColumn("root", F.col("node"))
        edges = _verify(
            _cross_component_pairs(postings, stage), sets, similarity
        ).where("jaccard IS NOT NULL")
        for side in "ab":
            edges = edges.join(
                texts.selectExpr(f"node AS {side}", f"first_id AS id_{side}"), side
            )
        pairs = edges.selectExpr("array_sort(array(id_a, id_b)) AS ids", "jaccard")
        pairs = materialize(
            pairs.selectExpr("ids[0] AS text_id_a", "ids[1] AS text_id_b", "jaccard")
        )
        text_ids = materialize(texts.selectExpr("digest AS key", "first_id"))
    docs_with_ids = join_facts(docs, text_ids, _text_digest()).withColumn(
        "text_id", F.coalesce(f"{FACTS}.first_id", "doc_id")
    )
    return pairs, docs_with_ids.drop(FACTS)


def assign_near_duplicate_groups(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Add n_shingles and component_id, the smallest doc_id in the document's connected component."""
    groups = _cluster_texts(docs, similarity).selectExpr(
        "digest AS key", "size", "head.first_id"
    )
    output_columns = {
        "n_shingles": F.coalesce(f"{FACTS}.size", F.lit(0)),
        "component_id": F.coalesce(f"{FACTS}.first_id", "doc_id"),
    }
    return (
        join_facts(docs, groups, _text_digest()).withColumns(output_columns).drop(FACTS)
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one unmodified row per group, the one with the smallest doc_id. Repeated rows are deduplicated too."""
    representatives = _cluster_texts(docs, similarity).where("digest = head.digest")
    representatives = representatives.selectExpr(
        f"struct(head.first_id AS id, digest) AS {KEY}", f"true AS {FACTS}"
    )
    keyed_docs = docs.withColumn(
        KEY,
        F.struct(
            F.col("doc_id").cast("long").alias("id"), _text_digest().alias("digest")
        ),
    )
    retained_docs = keyed_docs.join(representatives, KEY, "left").where(
        f"{FACTS} OR NOT {_HAS_WORDS}"
    )
    return retained_docs.dropDuplicates([KEY]).drop(KEY, FACTS)


def _text_digest() -> Column:
    return F.unhex(F.sha2("text", 256))


def _cluster_texts(docs: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Return digest, size and head (the group representative's first_id and digest) per distinct non-blank text.

    Near-duplicates share their prefix shingles, so a full self-join would take quadratic time. Each set is first
    compared with one pivot set per shingle, which clusters most of them. The full join then runs only across
    groups, since an edge within a group would not change the components.
    """
    with scratch_tables() as stage:
        texts = _distinct_texts(docs, similarity, stage)
        sets = stage(_sort_shingles_by_frequency(texts, similarity))
        pivot_pairs = stage(
            _verify(
                _pair_with_pivots(_prefix_postings(sets, similarity)), sets, similarity
            )
        )
        roots = connected_components(pivot_pairs.where("jaccard IS NOT NULL"), stage)

        postings = stage(_prefix_postings(_with_roots(sets, roots), similarity))
        unverified_pairs = _cross_component_pairs(postings, stage).join(
            pivot_pairs, ["a", "b"], "left_anti"
        )
        cross_edges = stage(
            _verify(unverified_pairs, sets, similarity)
            .where("jaccard IS NOT NULL")
            .select("a", "b")
        )
        roots = connected_components(cross_edges.union(roots), stage)

        members = _with_roots(texts.drop("shingles"), roots)
        representative_expr = F.expr(
            "min(struct(first_id IS NULL AS unnamed, first_id, digest)) AS head"
        )
        representatives = members.groupBy("root").agg(representative_expr)
        return materialize(
            join_skewed(members, representatives, ["root"]).select(
                "digest", "size", "head"
            )
        )


def _count_unique_shingles(texts: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Return n_private for each text_hash: a lower bound on the number of shingles unique to that text.

    Only a fraction of the hash range is sampled, enough for a typical text to fill its prefix with unique
    shingles. Texts that do not are passed on to the join, so the fraction affects cost but never the result.
    """
    sample_fraction = 1.5 * (1 - similarity.threshold) + 0.15
    kernel = partial(shingle_sets, width=similarity.width, share=sample_fraction)
    return (
        texts.select("text_hash", "text")
        .mapInArrow(kernel, "text_hash long, shingles array<long>")
        .selectExpr("text_hash", "explode(shingles) AS shingle")
        .groupBy("shingle")
        .agg(
            F.min("text_hash").alias("text_hash"),
            F.max("text_hash").alias("other_hash"),
        )
        .where("text_hash = other_hash")
        .groupBy("text_hash")
        .agg(F.count("*").alias("n_private"))
    )


def _distinct_texts(
    docs: DataFrame, similarity: SimilarityRule, stage: Stage
) -> DataFrame:
    """Return node, digest, first_id, size and shingles (null if no match is possible) per distinct non-blank text."""
    texts = docs.where(_HAS_WORDS).select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text"
    )
    texts_with_counts = texts.join(
        stage(_count_unique_shingles(texts, similarity)), "text_hash", "left"
    )
    sets = texts_with_counts.select(
        "doc_id", _text_digest().alias("digest"), "n_private", "text"
    ).mapInArrow(
        partial(shingle_sets, width=similarity.width),
        "doc_id long, digest binary, n_private long, shingles array<long>",
    )
    has_unique_prefix = f"n_private >= {similarity.prefix_length('size')}"
    deduplicated = (
        sets.withColumn("size", F.size("shingles").cast("long"))
        .withColumn("shingles", F.expr(f"if({has_unique_prefix}, NULL, shingles)"))
        .groupBy("digest", "size")
        .agg(F.min("doc_id").alias("first_id"), F.first("shingles").alias("shingles"))
    )
    # Node ids are read only from the staged table, so task retries cannot change them.
    return stage(deduplicated.withColumn("node", F.monotonically_increasing_id()))


def _sort_shingles_by_frequency(
    texts: DataFrame, similarity: SimilarityRule
) -> DataFrame:
    """Return node, size and the sorted ``tokens`` of its shared shingles for each set with a shared prefix shingle.

    A token packs the shingle's log frequency into the high bits and its hash into the rest, so rare ones sort first.
    Each token flips one bit of the set's ``parity``, so the Hamming distance between two bitmaps is a lower bound
    on the number of differing tokens.
    """
    node_shingles = texts.selectExpr("node", "size", "explode(shingles) AS shingle")
    shared_shingles = node_shingles.groupBy("shingle").count().where("count > 1")
    token_expr = (
        "shiftleft(bigint(6 * log2(count)), 55) | shiftrightunsigned(shingle, 9)"
    )
    word_template = (
        "bit_xor(if(shiftright(token, 6) % {} = {}, shiftleft(1L, int(token % 64)), 0))"
    )
    parity_expr = array(
        word_template.format(len(_PARITY_WORD_INDEXES), word)
        for word in _PARITY_WORD_INDEXES
    )
    return (
        join_skewed(node_shingles, shared_shingles, ["shingle"])
        .select("node", "size", F.expr(token_expr).alias("token"))
        .groupBy("node", "size")
        .agg(
            F.sort_array(F.collect_list("token")).alias("tokens"),
            F.expr(parity_expr).alias("parity"),
        )
        .where(f"size - size(tokens) < {similarity.prefix_length('size')}")
    )


def _prefix_postings(sets: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Return one posting per shared prefix shingle, with its token, token index and ``reach`` (maximum match size).

    Two sets can match only if the number of differing tokens is at most the sum of their ``leeway`` values.
    """
    p, q = similarity.ratio
    unique_count = "(size - size(tokens))"
    prefix = (
        f"slice(tokens, 1, int({similarity.prefix_length('size')} - {unique_count}))"
    )
    passthrough_cols = [name for name in sets.columns if name != "tokens"]
    postings = sets.selectExpr(
        *passthrough_cols, f"{unique_count} AS private", f"{prefix} AS prefix"
    )
    return postings.selectExpr(
        *passthrough_cols, "private", "posexplode(prefix) AS (index, token)"
    ).selectExpr(
        *[
            *passthrough_cols,
            "token",
            "index",
            f"{similarity.reach('size', '(private + index)')} AS reach",
        ],
        f"size * {q - p} / {p + q} - private + 1e-4 AS leeway",
    )


def _with_roots(nodes: DataFrame, roots: DataFrame) -> DataFrame:
    return nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _posting_struct(name: str) -> Column:
    return F.struct("reach", "node", "size", "index", "leeway", "parity").alias(name)


def _hamming_lower_bound(x: str, and_mask: str, or_mask: str) -> str:
    """Return SQL for a lower bound on the Hamming distance from `x` to any bitmap in a group, given their AND and OR."""
    return " + ".join(
        f"bit_count({x}[{w}] & ~{or_mask}[{w}] | ~{x}[{w}] & {and_mask}[{w}])"
        for w in _PARITY_WORD_INDEXES
    )


def _pair_with_pivots(postings: DataFrame) -> DataFrame:
    """Pair each set with the pivot of each prefix shingle: the set with the largest ``reach``, the least modified."""
    pivots = (
        postings.select("token", _posting_struct("y"))
        .groupBy("token")
        .agg(F.max("y").alias("y"))
    )
    pairs = _filter_candidate_pairs(
        join_skewed(postings.select("token", _posting_struct("x")), pivots, ["token"])
    )
    # A pair may share earlier tokens whose pivot is a third set, so both suffixes must start at the first token.
    return pairs.withColumns({"index_a": F.lit(0), "index_b": F.lit(0)})


def _cross_component_pairs(postings: DataFrame, stage: Stage) -> DataFrame:
    """Return all candidate pairs whose sets have different component roots.

    The smaller set of a pair needs a ``reach`` of at least its own size, which roughly halves its prefix. Filters
    are applied to aggregates first, to avoid pairwise comparisons among the many sets that fail them: a group is
    checked against its token's few distinct sizes before their sets, and a set against a group before its members.
    """
    groups = postings.groupBy("token", "root").agg(
        F.min("size").alias("smallest"),
        F.max(F.least("size", "reach")).alias("largest_partner"),
        F.ceil(F.count("*") / _TILE_SIZE).alias("n_parts"),
    )
    smaller_postings = postings.where("size <= reach")
    size_stats = smaller_postings.groupBy(
        F.col("token").alias("own_token"), "size"
    ).agg(
        F.max("reach").alias("reach"),
        F.expr("if(min(root) = max(root), min(root), NULL) AS only_root"),
    )
    join_condition = "token = own_token AND NOT root <=> only_root AND size <= largest_partner AND smallest <= reach"
    candidates = join_skewed(
        postings,
        groups.join(size_stats, F.expr(join_condition), "left_semi"),
        ["token", "root"],
    )
    candidates = stage(
        candidates.withColumn("part", F.pmod(F.xxhash64("node"), "n_parts"))
    )

    group_summaries = _summarise_groups(candidates)
    tile_counts = stage(
        candidates.groupBy("token").agg(
            F.ceil(F.count_distinct("root") / _TILE_SIZE).alias("n_tiles")
        )
    )
    probes = join_skewed(
        smaller_postings.select(
            "token", F.col("root").alias("own_root"), _posting_struct("x")
        ),
        tile_counts,
        ["token"],
    )
    probes = probes.selectExpr(
        "* EXCEPT (n_tiles)", "explode(sequence(0, n_tiles - 1)) AS tile"
    )
    tiled_groups = join_skewed(group_summaries, tile_counts, ["token"]).withColumn(
        "tile", F.pmod(F.xxhash64("root"), "n_tiles")
    )
    candidate_groups = (
        probes.join(tiled_groups, ["token", "tile"])
        .where("own_root != root AND x.size <= largest_partner AND smallest <= x.reach")
        .where(
            f"{_hamming_lower_bound('x.parity', 'in_all', 'in_any')} <= x.leeway + leeway"
        )
        .selectExpr("token", "root", "x", "explode(sequence(0, n_parts - 1)) AS part")
    )
    posting_pairs = candidate_groups.join(
        candidates.select("token", "root", "part", _posting_struct("y")),
        ["token", "root", "part"],
    )
    return _filter_candidate_pairs(
        posting_pairs.where("(x.size, x.node) < (y.size, y.node)")
    )


def _summarise_groups(postings: DataFrame) -> DataFrame:
    """Aggregate postings by token and group into the maximum ``leeway`` and the AND and OR of their parity bitmaps."""
    and_mask, or_mask = (
        array(f"{agg_func}(parity[{word}])" for word in _PARITY_WORD_INDEXES)
        for agg_func in ("bit_and", "bit_or")
    )
    return postings.groupBy(
        "token", "root", "smallest", "largest_partner", "n_parts"
    ).agg(
        F.max("leeway").alias("leeway"),
        F.expr(and_mask).alias("in_all"),
        F.expr(or_mask).alias("in_any"),
    )


def _filter_candidate_pairs(posting_pairs: DataFrame) -> DataFrame:
    """Apply the size and bitmap filters to postings x and y. Return distinct pairs a < b with their first match indexes."""
    bitmap_filter = f"{_hamming_lower_bound('x.parity', 'y.parity', 'y.parity')} <= x.leeway + y.leeway"
    ordered_pairs = posting_pairs.where(
        f"x.node != y.node AND x.size <= y.reach AND y.size <= x.reach AND {bitmap_filter}"
    ).selectExpr("if(x.node < y.node, x, y) AS x", "if(x.node < y.node, y, x) AS y")
    return ordered_pairs.groupBy(
        F.col("x.node").alias("a"), F.col("y.node").alias("b")
    ).agg(F.min("x.index").alias("index_a"), F.min("y.index").alias("index_b"))


def _verify(pairs: DataFrame, sets: DataFrame, similarity: SimilarityRule) -> DataFrame:
    """Compute the Jaccard similarity of each pair (a, b), or null if it is below the threshold."""
    for side in "ab":
        pairs = pairs.join(
            sets.selectExpr(
                f"node AS {side}", f"size AS size_{side}", f"tokens AS tokens_{side}"
            ),
            side,
        )
    suffixes = [
        f"slice(tokens_{side}, index_{side} + 1, size(tokens_{side})) AS suffix_{side}"
        for side in "ab"
    ]
    min_overlap = f"{similarity.needed_overlap('size_a', 'size_b')} AS needed"
    return (
        pairs.selectExpr("a", "b", "size_a + size_b AS sizes", min_overlap, *suffixes)
        .mapInArrow(overlaps, "a long, b long, sizes long, overlap long")
        .selectExpr("a", "b", "overlap / (sizes - overlap) AS jaccard")
    )
