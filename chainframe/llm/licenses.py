"""Detect license notices using a positional index of rare words, in pure Spark SQL.

Texts are scanned once to record the positions of words in the template vocabulary, which also give
each word's inverse document frequency (IDF). Each template is looked up by its two mandatory words
with the highest IDF, producing a candidate wherever both imply the same start position. A candidate
matches if all its key phrases are at their expected positions, so the choice of lookup words
affects only performance.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, regexp_extract_all

from chainframe.llm.frames import (
    DOCUMENT_KEY,
    attach,
    key_columns,
    create_literal_df,
    settle,
    materialize_with_metrics,
)
from chainframe.llm.license_templates import (
    BASE_PHRASES,
    LICENSE_NOTICES,
    LicenseTemplate,
)
from chainframe.llm.text import lower_ascii

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOOKUP_WORDS = 2
_DOCUMENT_KEY_COLUMNS = {name: name for name in DOCUMENT_KEY}


class LicenseScanner:
    """Find occurrences of ``base_phrases`` and additional license ``notices`` in documents."""

    def __init__(
        self,
        documents: DataFrame,
        base_phrases: Sequence[LicenseTemplate] = BASE_PHRASES,
        notices: Sequence[LicenseTemplate] = LICENSE_NOTICES,
    ):
        self._documents = documents
        postings = _postings([*base_phrases, *notices], len(base_phrases))
        vocabulary = sorted({posting["word"] for posting in postings})
        words = regexp_extract_all(
            expr(lower_ascii("coalesce(text, '')")), lit(_WORD_PATTERN), 0
        )
        # Always keep each document's first row so that its word count is available.
        self._places, (n_documents,) = materialize_with_metrics(
            documents.select(*map(expr, key_columns()), words.alias("words"))
            .selectExpr(*DOCUMENT_KEY, "size(words) AS n_words", "words")
            .selectExpr(
                "* EXCEPT (words)", "posexplode_outer(words) AS (position, word)"
            )
            .filter(expr("coalesce(position, 0) = 0") | col("word").isin(vocabulary)),
            "count_if(coalesce(position, 0) = 0)",
        )
        self._index = settle(self._weigh(postings, vocabulary, n_documents))

    def matches(self) -> DataFrame:
        """Return one row per match: document key, ``label``, ``is_base``, ``start`` and ``score``.

        ``start`` is the position of the first mandatory word. ``score`` is the IDF-weighted
        fraction of the template's words found at their expected positions.
        """
        lookup_words_df = broadcast(self._index.filter("bit > 0"))
        candidates_df = settle(
            self._places.join(lookup_words_df, "word")
            .groupBy(
                *DOCUMENT_KEY,
                "template",
                "all_bits",
                expr("position - offset AS start"),
            )
            .agg(expr("bit_or(bit) AS bits"))
            .filter("bits = all_bits")
            .drop("bits", "all_bits")
        )
        candidate_keys_df = candidates_df.select(*DOCUMENT_KEY).distinct()
        join_key_expr = "struct(doc_id, variant, position, word) AS place"
        occurrences_df = attach(
            self._places, candidate_keys_df, _DOCUMENT_KEY_COLUMNS, "left_semi"
        )
        return (
            candidates_df.join(broadcast(self._index), "template")
            .withColumn("position", expr("start + offset"))
            .selectExpr("*", join_key_expr)
            .join(
                occurrences_df.selectExpr(join_key_expr, "true AS found").distinct(),
                "place",
                "left",
            )
            .groupBy(*DOCUMENT_KEY, "template", "label", "is_base", "start")
            .agg(
                expr("count_if(mandatory AND found IS NULL) AS missing"),
                expr("sum(if(found, idf, 0)) / sum(idf) AS score"),
            )
            .filter("missing = 0")
            .drop("template", "missing")
        )

    def labelled(self) -> DataFrame:
        """Return the documents with columns summarizing their license matches.

        Adds ``n_words``; ``n_base``, ``base_labels`` and the minimum and maximum start position
        (``first_word``, ``last_word``) for the base phrases; and ``labels`` and the highest
        ``score`` across all templates. Labels are deduplicated, sorted and comma-separated. Texts
        with no match, including null and blank texts, get empty labels, null positions and score 0.
        """
        matches_df = self.matches().selectExpr(
            *DOCUMENT_KEY,
            "label",
            "score",
            "if(is_base, label, NULL) AS base_label",
            "CAST(if(is_base, start, NULL) AS BIGINT) AS base_start",
        )
        word_counts_df = self._places.filter("coalesce(position, 0) = 0").select(
            *DOCUMENT_KEY, "n_words"
        )
        summary_df = (
            word_counts_df.unionByName(matches_df, allowMissingColumns=True)
            .groupBy(*DOCUMENT_KEY)
            .agg(
                expr("CAST(max(n_words) AS BIGINT) AS n_words"),
                expr("count(base_start) AS n_base"),
                expr("min(base_start) AS first_word"),
                expr("max(base_start) AS last_word"),
                expr(
                    "array_join(sort_array(collect_set(base_label)), ',') AS base_labels"
                ),
                expr("array_join(sort_array(collect_set(label)), ',') AS labels"),
                expr("coalesce(max(score), 0) AS score"),
            )
        )
        return attach(self._documents, summary_df, extra_bytes="2 * length(labels)")

    def _weigh(
        self, postings: list[dict], vocabulary: list[str], n_documents: int
    ) -> DataFrame:
        """Return the postings with their ``idf`` and a ``bit`` flag for each lookup word."""
        postings_df = create_literal_df(
            self._documents.sparkSession,
            postings,
            "template: int, label: string, is_base: boolean, word: string, offset: int,"
            " mandatory: boolean",
        )
        doc_frequencies_df = (
            self._places.filter(col("word").isin(vocabulary))
            .select("word", *DOCUMENT_KEY)
            .distinct()
            .groupBy("word")
            .count()
        )
        # Store IDF as integer thousandths so that sums do not depend on aggregation order.
        idf_expr = f"ceil(1000 * ln(({n_documents} + 2D) / (coalesce(count, 0) + 1)))"
        rank_expr = "row_number() OVER (PARTITION BY template ORDER BY mandatory DESC, idf DESC, offset)"
        return (
            postings_df.join(doc_frequencies_df, "word", "left")
            .selectExpr("* EXCEPT (count)", f"{idf_expr} AS idf")
            .selectExpr("*", f"{rank_expr} AS rank")
            .selectExpr(
                "*", f"if(mandatory AND rank <= {_LOOKUP_WORDS}, 1 << rank, 0) AS bit"
            )
            .selectExpr(
                "* EXCEPT (rank)", "sum(bit) OVER (PARTITION BY template) AS all_bits"
            )
        )


def _postings(templates: Sequence[LicenseTemplate], base_count: int) -> list[dict]:
    """Build one posting per template word, with its ``offset`` from the first mandatory word."""
    postings = []
    for template_id, (label, wording) in enumerate(templates):
        parts = re.split("[{}]", wording.encode().lower().decode())
        words = [
            (word, part_idx % 2 == 1)
            for part_idx, part in enumerate(parts)
            for word in re.findall(_WORD_PATTERN, part)
        ]
        mandatory_flags = [mandatory for _, mandatory in words]
        if not any(mandatory_flags):
            raise ValueError(f"a template of {label} has no key phrase")
        template_fields = {
            "template": template_id,
            "label": label,
            "is_base": template_id < base_count,
        }
        for offset, (word, mandatory) in enumerate(
            words, start=-mandatory_flags.index(True)
        ):
            postings.append(
                {
                    **template_fields,
                    "word": word,
                    "offset": offset,
                    "mandatory": mandatory,
                }
            )
    return postings
