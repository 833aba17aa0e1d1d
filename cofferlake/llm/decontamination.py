"""Finding benchmark passages in training documents by spaced seeds, with built-in functions only.

A mask such as `1101111` is laid over the words at every position, and the words under its ones are
hashed. Equal hashes in a document and a benchmark item are a hit, even if the words under the zeros
were replaced. The words around each hit are then compared one by one.

The search does not shuffle the corpus: its seeds pass a broadcast Bloom filter of fixed greatest size
during the scan, and only those that get through are joined to the benchmark's, which may be of any size.
The seeds of a passage that very many documents quote are salted, and copies of an item are searched for once.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    concat,
    expr,
    isnotnull,
    lit,
    lower,
    regexp_extract_all,
    transform,
)

from cofferlake.llm.rows import document_key, unwrap_rows, wrap_rows
from cofferlake.operators.bloom import apply_bloom_filter
from cofferlake.operators.joins import fits_broadcast, anti_join_batch
from cofferlake.operators.skew import share_count
from cofferlake.storage import materialize


def _set_bit_positions(mask: str) -> list[int]:
    return [index for index, digit in enumerate(mask) if digit == "1"]


@dataclass(frozen=True)
class MatchConfig:
    """When a document overlaps a benchmark item. Words are runs of letters and digits, in lower case.

    Attributes:
        window: The number of consecutive words compared.
        substitutions: How many of them may differ, or lie beyond the end of either text.
        min_item_words: An item too short for that must occur whole. One shorter than this is no evidence.
        masks: Together they must hit every such window, which is checked.
    """

    window: int = 13
    substitutions: int = 2
    min_item_words: int = 8
    masks: tuple[str, ...] = ("1101111", "110010111")

    def __post_init__(self):
        if any(
            set(mask) - {"0", "1"} or mask[0] != "1" or mask[-1] != "1"
            for mask in self.masks
        ):
            raise ValueError(
                "a mask consists of ones and zeros, and starts and ends with a one"
            )
        if self.min_item_words < self.shortest_mask:
            raise ValueError(f"no mask fits an item of {self.min_item_words} words")
        if self.lead + self.window > 62:
            raise ValueError(
                "the words around a hit must fit 62 bits: use a shorter window or longer masks"
            )
        placements = [
            {offset + index for index in _set_bit_positions(mask)}
            for mask in self.masks
            for offset in range(self.window - len(mask) + 1)
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(replaced) for placement in placements):
                raise ValueError(
                    f"the masks miss a window whose words {replaced} are replaced"
                )

    @property
    def shortest_mask(self) -> int:
        """The least number of words that a seed spans."""
        return min(map(len, self.masks))

    @property
    def lead(self) -> int:
        """How many words in front of a hit a window that holds it can start."""
        return self.window - self.shortest_mask


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Where `docs(doc_id, text)` overlap `benchmark(item_id, text)`.

    Returns `(document, item_id, start, end)` for each alignment of an item with a document: the
    `document_key`, and the word positions from the first to just after the last agreeing word.
    Repeated rows of either table count once. Null and empty texts overlap nothing.
    """
    items = benchmark.select("item_id", _hash_words(matching))
    length = f"size(words) - {matching.lead}"
    around = (
        f"struct(at, slice(words, at + 1, {matching.lead + matching.window}) AS words)"
    )
    needed = f"least({length}, {matching.window - matching.substitutions})"
    item_seeds = materialize(
        _generate_seeds(items.where(f"{length} >= {matching.min_item_words}"), matching)
        .selectExpr("seed", "item_id", f"{needed} AS needed", f"{around} AS theirs")
        .distinct()
    )
    texts = docs.select(document_key().alias("document"), _hash_words(matching))
    sifted = apply_bloom_filter(
        _generate_seeds(texts, matching), item_seeds, "seed"
    ).selectExpr("seed", "document", "at", f"{around} AS ours")
    return _verify_hits(_join_seeds(sifted, item_seeds), matching)


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add `contaminated`, the number of items overlapped as `n_items`, and `longest_overlap` in words (0 if none).

    An id that comes with several wordings counts as that many items.
    """
    found = materialize(
        find_overlaps(docs, _deduplicate_benchmark(benchmark, matching), matching)
        .groupBy("document", "item_id")
        .agg(expr("max(end - start) AS longest"))
        .groupBy("document")
        .agg(
            expr("sum(item_id.copies) AS n_items"),
            expr("max(longest) AS longest_overlap"),
        )
    )
    return unwrap_rows(
        wrap_rows(docs, document=document_key()).join(found, "document", "left"),
        contaminated=isnotnull("n_items"),
        n_items=expr("coalesce(n_items, 0)"),
        longest_overlap=expr("coalesce(longest_overlap, 0)"),
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """The documents that overlap no benchmark item, unchanged."""
    found = materialize(
        find_overlaps(docs, _deduplicate_benchmark(benchmark, matching), matching)
        .select("document")
        .distinct()
    )
    return unwrap_rows(
        anti_join_batch(wrap_rows(docs, document=document_key()), found, ["document"])
    )


def _deduplicate_benchmark(benchmark: DataFrame, matching: MatchConfig) -> DataFrame:
    """One item for all that have the same words. Its `item_id` is a `digest` of those, and the number of `copies`."""
    return (
        benchmark.groupBy(_hash_words(matching))
        .agg(
            F.min("text").alias("text"),
            expr("count(DISTINCT struct(item_id)) AS copies"),
        )
        .selectExpr("struct(xxhash64(words) AS digest, copies) AS item_id", "text")
    )


def _hash_words(matching: MatchConfig) -> Column:
    """The `words` of `text`, each as a 32-bit hash, after `lead` nulls on which windows can start."""
    words = regexp_extract_all(lower("text"), lit(r"[\p{L}\p{M}\p{N}]+"), 0)
    padding = array_repeat(lit(None).cast("int"), matching.lead)
    return concat(padding, transform(words, lambda word: F.hash(word))).alias("words")


def _generate_seeds(texts: DataFrame, matching: MatchConfig) -> DataFrame:
    """A row for each position `at` and mask, with its `seed`. Generated code shares `words` among those rows."""
    hashes = [
        f"xxhash64({number}, {', '.join(f'get(words, at + {matching.lead + index})' for index in _set_bit_positions(mask))})"
        for number, mask in enumerate(matching.masks)
    ]
    last = f"size(words) - {matching.lead + matching.shortest_mask}"
    positions = texts.selectExpr(
        "*", f"explode(IF({last} >= 0, sequence(0, {last}), NULL)) AS at"
    )
    return positions.selectExpr("*", f"explode(array({', '.join(hashes)})) AS seed")


def _join_seeds(seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Join on `seed`: by broadcast if the benchmark's fit, and otherwise with each hot seed spread over many tasks.

    A seed is hot if it fills more than one share of the work, so the broadcast list has fewer rows than shares.
    """
    if fits_broadcast(item_seeds):
        return seeds.join(broadcast(item_seeds), "seed")
    stored = materialize(seeds)
    share = stored.count() // share_count(seeds.sparkSession) + 1
    hot = materialize(
        stored.groupBy("seed")
        .agg(expr(f"int(ceil(count(*) / {share})) AS ways"))
        .where("ways > 1")
    )

    def salted(rows: DataFrame, salt: str) -> DataFrame:
        spread = rows.join(broadcast(hot), "seed", "left").fillna({"ways": 1})
        return spread.withColumn("salt", expr(salt)).drop("ways")

    copies = salted(item_seeds, "explode(sequence(0, ways - 1))")
    return salted(stored, "pmod(hash(document, at), ways)").join(
        copies, ["seed", "salt"]
    )


def _verify_hits(hits: DataFrame, matching: MatchConfig) -> DataFrame:
    """Compare the words around each hit as a bit set, and merge the windows that agree well enough."""
    # Written out word by word, this would swell the scan's generated code beyond what the JVM compiles.
    same = "zip_with(ours.words, theirs.words, (a, b) -> IF(a = b, 1L, 0L))"
    agreeing = f"aggregate(reverse({same}), 0L, (bits, bit) -> 2 * bits + bit)"
    windows = ", ".join(
        f"agreeing & {(2**matching.window - 1) << start}L"
        for start in range(matching.lead + 1)
    )
    return (
        hits.selectExpr(
            "document",
            "item_id",
            "needed",
            "at",
            "at - theirs.at AS alignment",
            f"{agreeing} AS agreeing",
        )
        .selectExpr("*", f"explode(array({windows})) AS agreed")
        .where("bit_count(agreed) >= needed")
        .groupBy("document", "item_id", "alignment")
        .agg(
            expr(
                f"min(at + bit_count((agreed & -agreed) - 1)) - {matching.lead} AS start"
            ),
            expr(f"max(at + length(bin(agreed))) - {matching.lead} AS end"),
        )
        .drop("alignment")
    )
