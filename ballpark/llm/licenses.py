"""License detection in pure Spark SQL, using each file's own notice or else the nearest ancestor license file."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    length,
    lit,
    lower,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from ballpark.errors import InvalidOptionsError
from ballpark.llm import license_texts as wording
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import checkpoint, staging

UNRECOGNIZED = "NOASSERTION"

# Sentinel license for a notice that only refers to a license file.
_EXTERNAL_LICENSE_REFERENCE = ""
_MAX_TEMPLATE_CHARS = 10_000_000
_LICENSE_FILE_PATTERN = r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*(\.\d+)?)?(\.(txt|md|rst|lesser|lib))?$"
_CHARS_PER_KEYWORD = 1000
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)?+"

# Each line or sentence is suffixed with this marker and its index, so a passage's position in the file can be recovered.
_MARKER = "\x00"
_SENTENCE_END_PATTERN = r"(?<=\S)(?=[ \t]*+\R)|(?<=\S\S\.)(?= ++\p{Lu})"
_COMMENT_BLOCK_PATTERN = (
    r"(?m)/\*(?:[^*]++|\*(?!/))*+.*+|(?:^[ \t]*+(?:#|//|--|;|%).*+\R?)++"
)
_BLANK_LINE_PATTERN = r"\n[ \t\r]*+\n"
_HORIZONTAL_RULE_PATTERN = rf"\n[ \t]*+[-=]{{4,}}+{_MARKER}\d++"

_SPDX_TAG = "SPDX-License-Identifier:"
_SPDX_OPERAND_PATTERN = rf"({_SPDX_TAG}|\G(?!^))[ (]*+([\w.+-]++)(?: WITH [\w.-]++)?+\)*+ (?:OR|AND|or|and) "
_SPDX_EXCEPTION_PATTERN = rf"({_SPDX_TAG}[ (]*+[\w.+-]++) WITH [\w.-]++"


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = wording.LICENSE_TEMPLATES,
    min_cosine: float = 0.8,
    keep_columns: Sequence[str] = (),
    keyword_pattern: str = wording.LICENSE_KEYWORD_PATTERN,
) -> DataFrame:
    """Detect the license of each file in a DataFrame with ``path`` and ``text`` columns.

    Returns ``keep_columns``, ``path``, ``license``, ``origin``, ``cosine``, ``license_path`` and ``other_licenses``.

    Every sentence, paragraph and comment block matching ``keyword_pattern`` is compared with ``templates``, a sequence
    of (license ID, text) pairs, regardless of file length. License files and keyword-dense files are also compared in
    full. A passage matches the most similar template that reaches ``min_cosine``, provided it contains the license name
    and version wherever the template does and adds no restrictive terms. A license statement that is not covered by any
    match yields ``NOASSERTION``, so an explicit notice is never overridden by an inherited license.

    An unrecognized restriction takes precedence, then an SPDX tag, then the first statement in the file. "All rights
    reserved" applies only when nothing else is declared. ``other_licenses`` is a comma-separated list of the remaining
    declared licenses, so a file is single-licensed only when it is null. Because licenses mention one another, a
    passage contained in a higher-scoring match is ignored.

    ``origin`` is ``header`` or ``license_file`` when the file declares its own license, ``inherited`` when it comes from
    the nearest folder with a license file (given by ``license_path``), and otherwise ``none`` with a null license. If a
    folder has several license files, the shortest name wins, with ties broken by sort order, and the rest go to
    ``other_licenses``. A license file that matches no template yields ``NOASSERTION``, which is also inherited.

    A null text has no notice and a null path has no folder. Duplicate rows are preserved, and empty input gives empty
    output. Other columns are ignored, as is any ``keep_columns`` entry that collides with an output column.
    """
    if not 0 < sum(len(text) for _, text in templates) <= _MAX_TEMPLATE_CHARS:
        raise InvalidOptionsError(
            f"The templates are broadcast and must have 1 to {_MAX_TEMPLATE_CHARS} characters"
        )
    with staging(files_df.sparkSession, "notices") as stage:
        declared_df = checkpoint(
            _with_declared_licenses(
                stage(_extract_notices(files_df, keep_columns, keyword_pattern)),
                templates,
                min_cosine,
            )
        )

    origin_expr = "IF(is_license_file, 'license_file', 'header') AS origin"
    explicit_df = declared_df.dropna(subset="license").selectExpr(
        "file",
        "license",
        origin_expr,
        "cosine",
        "file.path AS license_path",
        "other_licenses",
    )
    undeclared_df = declared_df.filter("license IS NULL").select("file", "folder")
    inherited_df = (
        Lookup.of(
            _find_nearest_licenses(
                undeclared_df.select("folder").distinct(),
                declared_df.filter("is_license_file"),
            )
        )
        .join_to(undeclared_df, ["folder"], "left")
        .withColumn("origin", expr("IF(license IS NULL, 'none', 'inherited')"))
        .select(explicit_df.columns)
    )
    passthrough_columns = (
        col("file")[name].alias(name)
        for name in (*keep_columns, "path")
        if name not in explicit_df.columns[1:]
    )
    return explicit_df.unionByName(inherited_df).select(
        *passthrough_columns, *explicit_df.columns[1:]
    )


def _extract_notices(
    files_df: DataFrame, keep_columns: Sequence[str], keyword_pattern: str
) -> DataFrame:
    """Extract each file's ``folder``, its candidate license ``passages``, and a hash of those passages as ``notice``."""

    def filter_by_keyword(segments: Column | str) -> Column:
        return F.filter(segments, lambda segment: segment.rlike(keyword_pattern))

    text = col("text")
    is_license_file = col("path").rlike(_LICENSE_FILE_PATTERN).eqNullSafe(True)
    spdx_expanded_text = regexp_replace(
        regexp_replace(text, _SPDX_OPERAND_PATTERN, f"$1 $2\n{_SPDX_TAG}"),
        _SPDX_EXCEPTION_PATTERN,
        "$1",
    )
    sentences = transform(
        split(spdx_expanded_text, _SENTENCE_END_PATTERN),
        lambda sentence, i: concat(sentence, lit(_MARKER), i),
    )
    normalized_path = regexp_replace(concat(lit("/"), "path"), r"/(\.?/)++", "/")

    is_license_like = col("is_license_file") | (
        size("cued") >= greatest(lit(2), length(text) / _CHARS_PER_KEYWORD)
    )
    block_passages = filter_by_keyword(
        concat(
            split(text, _BLANK_LINE_PATTERN),
            regexp_extract_all(text, lit(_COMMENT_BLOCK_PATTERN), 0),
        )
    )
    section_passages = when(
        is_license_like,
        array_append(filter_by_keyword(split(text, _HORIZONTAL_RULE_PATTERN)), text),
    ).otherwise(array())
    return (
        files_df.select(
            struct(*keep_columns, "path").alias("file"),
            is_license_file.alias("is_license_file"),
            regexp_extract(normalized_path, r"(?s).*/", 0).alias("folder"),
            when(is_license_file | text.rlike(keyword_pattern), sentences).alias(
                "sentences"
            ),
        )
        .select(
            "*",
            array_join("sentences", "").alias("text"),
            filter_by_keyword("sentences").alias("cued"),
        )
        .withColumn(
            "passages", array_distinct(concat("cued", block_passages, section_passages))
        )
        .drop("sentences", "text", "cued")
        .selectExpr(
            "*",
            "IF(size(passages) > 0, unhex(md5(is_license_file || to_json(passages))), NULL) AS notice",
        )
    )


def _with_declared_licenses(
    files_df: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Add the license each file declares. Many files share a notice, so notices are deduplicated before scoring."""
    with_notice_df = files_df.filter("notice IS NOT NULL")
    without_notice_df = files_df.filter("notice IS NULL")
    sentence_indices = regexp_extract_all("passage", lit(rf"{_MARKER}(\d++)")).try_cast(
        "array<int>"
    )
    passages_df = (
        with_notice_df.selectExpr(
            "notice", "is_license_file", "posexplode(passages) AS (number, passage)"
        )
        .distinct()
        .repartition("notice")
        .withColumns(
            {"first": array_min(sentence_indices), "last": array_max(sentence_indices)}
        )
        .withColumn("passage", regexp_replace("passage", rf"{_MARKER}\d++", ""))
    )
    candidates_df = passages_df.join(
        _match_templates(passages_df, templates, min_cosine).hint("merge"),
        ["notice", "number"],
        "left",
    )
    license_expr = f"coalesce(nullif(license, '{_EXTERNAL_LICENSE_REFERENCE}'), IF(is_license_file, '{UNRECOGNIZED}', NULL))"
    return (
        Lookup.of(_resolve_notice_licenses(candidates_df))
        .join_to(with_notice_df.drop("passages"), ["notice"], "left")
        .unionByName(without_notice_df.drop("passages"), allowMissingColumns=True)
        .withColumn("license", expr(license_expr))
    )


def _tokenize(text_column: str) -> Column:
    """Split text into words and numbers after stripping copyright holders and years and normalizing license names."""
    normalized_text = reduce(
        lambda acc, rule: regexp_replace(acc, *rule),
        wording.NORMALIZATION_RULES.items(),
        lower(text_column),
    )
    return regexp_extract_all(normalized_text, lit(_TERM_PATTERN), 0)


def _compute_term_frequencies(
    df: DataFrame, text_column: str, *key_columns: str
) -> DataFrame:
    """Return one row per key and ``term`` with its log-scaled term frequency ``tf``, excluding stop words."""
    return (
        df.select(*key_columns, explode(_tokenize(text_column)).alias("term"))
        .filter(~col("term").isin(wording.STOP_WORDS))
        .groupBy(*key_columns, "term")
        .agg(expr("1 + ln(count(*)) AS tf"))
    )


def _match_templates(
    passages_df: DataFrame, templates: Sequence[tuple[str, str]], min_cosine: float
) -> DataFrame:
    """Return the ``license`` and ``cosine`` similarity of the best eligible template for each passage that has one.

    TF-IDF vectors are sparse, with one row per term, so a passage is only compared with templates that share a term.
    Terms used by fewer licenses weigh more, and out-of-vocabulary terms weigh the most, which keeps unrelated prose
    from matching. Ties go to the greater license ID.
    """
    template_array = array(
        *(
            struct(lit(license_id).alias("license"), lit(text).alias("text"))
            for license_id, text in templates
        )
    )
    templates_df = passages_df.sparkSession.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "wording")
    )
    template_tf_df = checkpoint(
        _compute_term_frequencies(
            templates_df.select("template", "wording.*"), "text", "template", "license"
        ).withColumn("is_name", array_contains(_tokenize("license"), col("term")))
    )
    build_idf_expr = f"1 + ln({len(dict(templates)) + 1} / (1 + {{}}))".format
    idf_df = template_tf_df.groupBy("term").agg(
        expr(f"{build_idf_expr('count(DISTINCT license)')} AS idf")
    )
    template_vectors_df = template_tf_df.join(broadcast(idf_df), "term").selectExpr(
        "* EXCEPT (tf, idf)",
        "tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template)) AS template_weight",
        "count_if(is_name) OVER (PARTITION BY template) AS names",
    )
    return (
        _compute_term_frequencies(passages_df, "passage", "notice", "number")
        .join(broadcast(idf_df), "term", "left")
        .selectExpr(
            "notice",
            "number",
            "term",
            f"tf * coalesce(idf, {build_idf_expr(0)}) AS weight",
        )
        .withColumn("restricts", col("term").isin(wording.RESTRICTIVE_TERMS))
        .selectExpr(
            "*",
            "sqrt(sum(weight * weight) OVER (PARTITION BY notice, number)) AS norm",
            "count_if(restricts) OVER (PARTITION BY notice, number) AS restrictions",
        )
        .join(broadcast(template_vectors_df), "term")
        .groupBy("notice", "number", "template", "license")
        .agg(
            expr("round(sum(weight / norm * template_weight), 9) AS cosine"),
            expr(
                "count_if(is_name) = max(names) AND count_if(restricts) = max(restrictions) AS fits"
            ),
        )
        .filter(col("fits") & (col("cosine") >= min_cosine))
        .groupBy("notice", "number")
        .agg(expr("max(struct(cosine, license)) AS closest"))
        .select("notice", "number", "closest.*")
    )


def _resolve_notice_licenses(candidates_df: DataFrame) -> DataFrame:
    """Return each notice's primary license and ``other_licenses``, collecting only the best candidate per license."""
    passage = col("passage")
    license_id = col("license")
    fallback_license = (
        when(col("first") != col("last"), None)
        .when(passage.rlike(wording.LICENSE_STATEMENT_PATTERN), UNRECOGNIZED)
        .when(passage.rlike("(?i)all rights reserved"), wording.RIGHTS_RESERVED)
        .when(
            passage.rlike(wording.LICENSE_REFERENCE_PATTERN),
            _EXTERNAL_LICENSE_REFERENCE,
        )
        .when(col("is_license_file"), UNRECOGNIZED)
    )
    is_spdx_tag = passage.contains(_SPDX_TAG)
    is_weak = license_id.isin(_EXTERNAL_LICENSE_REFERENCE, wording.RIGHTS_RESERVED)
    priority = (
        when(
            (license_id == UNRECOGNIZED) & passage.rlike(wording.RESTRICTION_PATTERN), 0
        )
        .when(is_spdx_tag, 1)
        .when(license_id == wording.RIGHTS_RESERVED, 3)
        .otherwise(2)
    )
    enclosing_match_expr = """max(IF(cosine IS NULL OR claim.is_weak, NULL, struct(last, cosine))) OVER (
        PARTITION BY notice ORDER BY first, last DESC, cosine DESC, number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS around"""
    candidate = struct(
        is_weak.alias("is_weak"),
        priority,
        "first",
        -coalesce("cosine", lit(0)),
        license_id,
        "cosine",
    )
    other_licenses_expr = "sort_array(filter(found, (claim, place) -> place > 0 AND NOT claim.is_weak).license)"
    return (
        candidates_df.withColumn("license", coalesce(license_id, fallback_license))
        .filter(license_id.isNotNull())
        .select(
            "notice",
            "number",
            "first",
            "last",
            "cosine",
            is_spdx_tag.alias("is_tag"),
            candidate.alias("claim"),
        )
        .selectExpr("*", enclosing_match_expr)
        .filter(
            "is_tag OR (around.last >= last AND around.cosine >= coalesce(cosine, 0)) IS NOT TRUE"
        )
        .groupBy("notice", "claim.license")
        .agg(expr("min(claim) AS claim"))
        .groupBy("notice")
        .agg(expr("sort_array(collect_list(claim)) AS found"))
        .selectExpr(
            "notice",
            "found[0] AS best",
            f"nullif(array_join({other_licenses_expr}, ','), '') AS other_licenses",
        )
        .select("notice", "best.cosine", "best.license", "other_licenses")
    )


def _find_nearest_licenses(
    folders_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Return each folder's licenses from its nearest ancestor with a license file, including the folder itself."""
    primary_license_expr = "min(struct(length(file.path), file.path AS license_path, license, cosine)) AS best"
    other_licenses_expr = "nullif(array_join(sort_array(array_remove(stated, best.license)), ','), '') AS other_licenses"
    folder_licenses_df = (
        license_files_df.selectExpr(
            "*",
            "explode(split(concat_ws(',', license, other_licenses), ',')) AS stated",
        )
        .groupBy(col("folder").alias("ancestor"))
        .agg(expr(primary_license_expr), expr("collect_set(stated) AS stated"))
        .selectExpr(
            "ancestor",
            "best.license",
            "best.cosine",
            "best.license_path",
            other_licenses_expr,
        )
    )
    ancestors_expr = "transform(sequence(1, regexp_count(folder, '/')), depth -> substring_index(folder, '/', depth) || '/')"
    return (
        Lookup.of(folder_licenses_df)
        .join_to(
            folders_df.selectExpr("folder", f"explode({ancestors_expr}) AS ancestor"),
            ["ancestor"],
        )
        .groupBy("folder")
        .agg(
            expr(
                "max_by(struct(license, cosine, license_path, other_licenses), length(ancestor)) AS nearest"
            )
        )
        .select("folder", "nearest.*")
    )
