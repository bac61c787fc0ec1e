"""I-Match fingerprints (Chowdhury et al., 2002) with randomized lexicons (Kolcz et al., 2004), in pure Spark SQL.

The *lexicon* holds the terms whose inverse document frequency (IDF) is within a range, which excludes both stop words
and typos. A text's signature is the hash of its sorted distinct lexicon terms. Changing one term changes that hash, so
the lexicon is also randomly split into *subsets*, and a text gets an extra signature for each subset it has a term in.

Subset sizes decrease geometrically. For a text of any length, some subsets therefore contain only a few of its terms,
and the number of matching signatures measures how similar two texts are.

Terms are sorted and signed by their seeded 63-bit *term hash*, whose magnitude also determines the subset.
A fingerprint is 16 hex digits for the full lexicon, then per subset a dash, a 2-digit index and an 8-digit signature.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from dataclasses import asdict, dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_remove,
    array_union,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    explode,
    find_in_set,
    floor,
    get,
    least,
    listagg,
    lit,
    ln,
    lower,
    lpad,
    monotonically_increasing_id,
    pmod,
    regexp_extract_all,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from ballpark.errors import InvalidOptionsError
from ballpark.operators.joins import Lookup
from ballpark.sources import files
from ballpark.sources.scratch import stage

BROADCAST_THRESHOLD_BYTES = 32 << 20

_TERM_SEPARATOR_PATTERN = r"[^a-z\p{L}\p{N}\p{M}]++"
_TERMS_PER_SLOT = 4


@dataclass(frozen=True)
class IMatch:
    """I-Match parameters. A term is in the lexicon if ln(documents / document frequency) is in [min_idf, max_idf].

    This bounds the lexicon at exp(``max_idf``) times the average document's term count, at any corpus size. Each of
    the ``subsets`` is ``shrinkage`` times the size of the previous one, and the last holds the remainder. A text with
    fewer than ``min_terms`` lexicon terms is signed with all its terms, to avoid collisions between unrelated texts.
    """

    min_idf: float = 2.0
    max_idf: float = 9.0
    subsets: int = 80
    shrinkage: float = 0.9
    min_terms: int = 5
    seed: int = 0

    def __post_init__(self):
        if not (
            self.min_idf <= self.max_idf
            and 1 <= self.subsets <= 256
            and 0 < self.shrinkage < 1
        ):
            raise InvalidOptionsError(
                "Give a band that is not empty, 1 to 256 subsets and a shrinkage between 0 and 1"
            )

    def code_of(self, term: Column) -> Column:
        return shiftrightunsigned(xxhash64(lit(self.seed), term), 1)

    def subset_of(self, term_hash: Column) -> Column:
        return least(
            floor(ln(term_hash / 2.0**63) / math.log(self.shrinkage)),
            lit(self.subsets - 1),
        )

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate the Jaccard similarity of the terms behind two fingerprints. Equal fingerprints score 1.

        At similarity J, about log(1 - J) / log(``shrinkage``) subsets match. Returns null if either input is null.
        """
        left_sigs, right_sigs = (
            regexp_extract_all(side, lit(r"-(\w+)")) for side in (left, right)
        )
        subset_ids = array_union(
            *(regexp_extract_all(side, lit(r"-(\w\w)")) for side in (left, right))
        )
        score, max_score = (
            1 - F.pow(self.shrinkage, size(s))
            for s in (array_intersect(left_sigs, right_sigs), subset_ids)
        )
        return when(size(subset_ids) > 0, score / max_score).when(
            subset_ids.isNotNull(), 1.0
        )


@dataclass(frozen=True)
class Lexicon:
    """The ``terms`` within the IDF range. Fingerprints are only comparable if they were built with the same lexicon.

    The terms are broadcast if their measured size is within ``broadcast_bytes``, about a million terms by default.
    This is well above Spark's broadcast join threshold because the fallback shuffles one row per term per text.
    """

    terms: Lookup
    method: IMatch
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES

    @classmethod
    def of(cls, documents: DataFrame, method: IMatch = IMatch()) -> Lexicon:
        """Build a lexicon from the full ``text`` of every row. Null texts and duplicate rows count as documents."""
        idf = ln(lit(documents.count()) / col("count"))
        terms_df = documents.select(
            explode(_extract_distinct_terms(col("text"))).alias("term")
        )
        lexicon_df = (
            terms_df.groupBy("term")
            .count()
            .filter(idf.between(method.min_idf, method.max_idf))
        )
        return cls(Lookup.of(lexicon_df.select("term")), method)

    def save(self, path: str) -> None:
        """Write the lexicon to a new directory so that later crawls can produce comparable fingerprints."""
        terms_df = self.terms.table
        terms_df.write.parquet(files.join(path, "terms"))
        files.write_text(
            terms_df.sparkSession,
            files.join(path, "method.json"),
            json.dumps(asdict(self.method)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Lexicon:
        """Load a saved lexicon. ``method.json`` is written last, so a partial write is detected and rejected."""
        method_json = files.read_text(spark, files.join(path, "method.json"))
        if method_json is None:
            raise InvalidOptionsError(f"There is no complete lexicon in {path}")
        terms_df = spark.read.schema("term string").parquet(files.join(path, "terms"))
        return cls(Lookup.of(terms_df), IMatch(**json.loads(method_json)))

    def among(self, terms: Column) -> Column:
        """Filter an array of terms to those in the lexicon, using a hash table embedded as a literal."""

        def is_in_lexicon(slots: Column, term: Column) -> Column:
            return find_in_set(term, slots[pmod(F.hash(term), size(slots))]) > 0

        return _evaluate_once(
            self._hash_table,
            lambda slots: F.filter(terms, lambda term: is_in_lexicon(slots, term)),
        )

    @cached_property
    def _hash_table(self) -> Column:
        num_slots = self.terms.measures["rows"] // _TERMS_PER_SLOT + 1
        terms_by_slot = dict(
            self.terms.table.groupBy(pmod(F.hash("term"), num_slots))
            .agg(listagg("term", ","))
            .collect()
        )
        return split(
            lit(" ".join(terms_by_slot.get(slot, "") for slot in range(num_slots))), " "
        )


def with_fingerprint(
    documents: DataFrame,
    lexicon: Lexicon,
    text_col: str = "text",
    fingerprint_col: str = "fingerprint",
) -> DataFrame:
    """Add the fingerprint of the full ``text_col`` as ``fingerprint_col``, replacing any column of that name.

    Terms are lowercased runs of letters and digits. Term order and frequency are ignored, and identical texts get
    identical fingerprints. All texts that are null or have no terms share one fingerprint. Duplicate rows and all
    other columns are preserved, and empty input gives empty output.

    No shuffle is needed if the lexicon is small enough to broadcast. A larger lexicon is joined, with its frequent
    terms salted, and produces the same fingerprints.
    """
    method = lexicon.method
    if lexicon.terms.measures["bytes"] <= lexicon.broadcast_bytes:
        fingerprint = _evaluate_once(
            _extract_distinct_terms(col(text_col)),
            lambda terms: _compute_signatures(terms, lexicon.among(terms), method),
        )
        return documents.withColumn(fingerprint_col, fingerprint)

    indexed_df = documents.select(
        monotonically_increasing_id().alias("number"), struct("*").alias("row")
    )
    staged_df = stage(indexed_df, "fingerprinted")
    terms = _extract_distinct_terms(col("row")[text_col])
    lexicon_terms_df = (
        lexicon.terms.join_to(
            staged_df.select("number", explode(terms).alias("term")), ["term"], "semi"
        )
        .groupBy("number")
        .agg(collect_list("term").alias("in_band"))
    )
    fingerprint = _compute_signatures(terms, coalesce("in_band", array()), method)
    output_row = col("row").withField(f"`{fingerprint_col}`", fingerprint).alias("row")
    return (
        staged_df.join(lexicon_terms_df.hint("merge"), "number", "left")
        .select(output_row)
        .select("row.*")
    )


def _extract_distinct_terms(text: Column) -> Column:
    return array_remove(
        array_distinct(split(lower(coalesce(text, lit(""))), _TERM_SEPARATOR_PATTERN)),
        "",
    )


def _compute_signatures(terms: Column, lexicon_terms: Column, method: IMatch) -> Column:
    """Build the fingerprint string. Sorting the term hashes makes each subset a contiguous slice."""

    def build_fingerprint(sorted_hashes: Column, subset_ids: Column) -> Column:
        def hash_subset(ends: Column, end: Column, index: Column) -> Column:
            start = coalesce(get(ends, index - 1), lit(0))
            digest = shiftrightunsigned(
                xxhash64(F.slice(sorted_hashes, start + 1, end - start)), 32
            )
            return concat(
                _to_padded_hex(subset_ids[start], 2), _to_padded_hex(digest, 8)
            )

        end_offsets = transform(
            subset_ids,
            lambda subset_id, i: when(
                ~get(subset_ids, i + 1).eqNullSafe(subset_id), i + 1
            ),
        )
        signatures = _evaluate_once(
            array_compact(end_offsets),
            lambda ends: transform(ends, lambda end, i: hash_subset(ends, end, i)),
        )
        return lower(
            concat_ws("-", _to_padded_hex(xxhash64(sorted_hashes), 16), signatures)
        )

    def assign_subsets_and_hash(sorted_hashes: Column) -> Column:
        return _evaluate_once(
            transform(sorted_hashes, lambda term_hash: method.subset_of(term_hash)),
            partial(build_fingerprint, sorted_hashes),
        )

    selected_terms = _evaluate_once(
        lexicon_terms,
        lambda matched: when(size(matched) >= method.min_terms, matched).otherwise(
            terms
        ),
    )
    return _evaluate_once(
        sort_array(
            transform(selected_terms, lambda term: method.code_of(term)), asc=False
        ),
        assign_subsets_and_hash,
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda x: func(x))[0]


def _to_padded_hex(value: Column, width: int) -> Column:
    return lpad(F.hex(value), width, "0")
