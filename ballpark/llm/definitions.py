"""Reference implementations of the corpus queries in plain DuckDB SQL, without indexes. Used as test oracles."""

NEAR_DUPLICATE_DOCUMENTS_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(words[i : i + 4], ' ') FOR i IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM worded WHERE len(words) > 0
),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS common
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY 1, 2
),
links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * common >= 85 * (a.n + b.n - common)
),
reached(doc_id, member) AS (
    SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, other FROM reached JOIN links ON one = member
)
SELECT doc_id, n AS n_shingles, min(member) AS component_id, doc_id = min(member) AS kept
FROM reached JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, label, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE list_bool_and([x IS NOT NULL AND isfinite(x) FOR x IN embedding])
        AND list_bool_or([x <> 0 FOR x IN embedding])
),
links AS (
    SELECT a.vec_id AS one, b.vec_id AS other
    FROM usable a JOIN usable b ON a.label = b.label AND len(a.vector) = len(b.vector) AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.vector, b.vector) >= 0.93
),
reached(vec_id, member) AS (
    SELECT vec_id, vec_id FROM embeddings UNION SELECT vec_id, other FROM reached JOIN links ON one = member
)
SELECT vec_id, (SELECT count(*) FROM links WHERE one = vec_id) AS n_links, min(member) AS component_id,
    vec_id = min(member) AS kept
FROM reached GROUP BY vec_id
"""

RESAMPLED_DOCUMENTS_SQL = r"""
WITH RECURSIVE words AS (
    SELECT is_target, doc_id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    )) AS word
    FROM (SELECT false AS is_target, doc_id, text FROM documents UNION ALL SELECT true, NULL, text FROM benchmark)
),
shifted(byte, bits, register) AS (
    SELECT range, 0, range FROM range(256)
    UNION ALL SELECT byte, bits + 1, xor(register >> 1, (register & 1) * 3988292384) FROM shifted WHERE bits < 8
),
checked(word, rest, register) AS (
    SELECT DISTINCT word, hex(encode(word)), 4294967295 FROM words
    UNION ALL SELECT word, rest[3:], xor(c.register >> 8, s.register)
    FROM (FROM checked WHERE rest <> '') c
    JOIN shifted s ON bits = 8 AND byte = xor(c.register & 255, ('0x0' || rest[:2])::BIGINT)
),
features AS (
    SELECT *, xor(register, 4294967295) % 10000 AS bucket FROM words JOIN checked USING (word) WHERE rest = ''
),
gains AS (
    SELECT bucket, floor(1000 * ln((t + 1) * (sum(s) OVER () + 10000) / ((s + 1) * (sum(t) OVER () + 10000)))) AS gain
    FROM (
        SELECT bucket, count(*) FILTER (is_target)::DOUBLE AS t, count(*) FILTER (NOT is_target)::DOUBLE AS s
        FROM features GROUP BY bucket
    )
),
scored AS (
    SELECT doc_id, count(gain) AS n_features, coalesce(floor(sum(gain) / count(gain)), 0)::BIGINT AS weight,
        weight + floor(-1000 * ln(-ln(
            (('0x' || sha256('2024:' || doc_id)[:8])::BIGINT + 0.5::DOUBLE) / 4294967296
        )))::BIGINT AS score
    FROM documents LEFT JOIN (features JOIN gains USING (bucket)) USING (doc_id) GROUP BY doc_id
)
SELECT *, if(
    n_features >= 20 AND row_number() OVER best <= count(*) OVER (PARTITION BY n_features >= 20) // 10,
    row_number() OVER best, NULL
) AS rank
FROM scored WINDOW best AS (PARTITION BY n_features >= 20 ORDER BY score DESC, doc_id)
"""

INFILLING_EXAMPLES_SQL = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, regexp_extract_all(whole, '[A-Za-z]+|[^A-Za-z]') AS units,
        len(units) AS n, [('0x' || sha256('1:' || doc_id)[8 * i + 1 : 8 * i + 8])::BIGINT FOR i IN range(4)] AS h
    FROM documents
),
cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
        coalesce(array_to_string(units[1 : low], ''), '') AS head,
        coalesce(array_to_string(units[low + 1 : high], ''), '') AS middle,
        coalesce(array_to_string(units[high + 1 : n], ''), '') AS tail,
        CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
            WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form,
    if(form = 'plain', NULL, length(head)) AS prefix_chars, if(form = 'plain', NULL, length(middle)) AS middle_chars,
    sha256(CASE form WHEN 'plain' THEN whole WHEN 'psm' THEN '<P>' || head || '<S>' || tail || '<M>' || middle
        ELSE '<S>' || tail || '<P>' || head || '<M>' || middle END) AS output_sha256,
    sha256(whole) AS restored_sha256
FROM cut
"""
