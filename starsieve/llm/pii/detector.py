"""PII detection and redaction in pure Spark SQL, using gradient boosting over candidate spans.

Generators produce overlapping candidates, boosted trees score each on its format and context, and
the calibrated scores are filtered by a per-kind threshold. A fitted detector compiles to a single
SQL expression, so applying it requires no shuffle or Python UDF.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starsieve.functions.text import bind_variables, quoted
from starsieve.llm.expressions import prefix_scan, text_or_empty
from starsieve.llm.frames import sample_by_hash
from starsieve.llm.pii.boosting import BoostedTrees
from starsieve.llm.pii.candidates import PII_KINDS, candidates
from starsieve.llm.regression import fit_logistic, sigmoid
from starsieve.workspace import materialize, release

_CALIBRATION_FOLDS = 4
_CHUNK_CHARS = 1024


@dataclass(frozen=True)
class PiiDetector:
    """Boosted trees, a linear calibration from margin to log-odds, and per-kind thresholds."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: tuple[float, ...]

    def spans(self, text: str) -> str:
        """Return SQL for the detected spans of a text, sorted by start, then ``PII_KINDS`` order.

        Spans flagged ``certain`` are always kept. Other spans must meet their threshold and must
        not be contained in another span.
        """
        log_odds = (
            f"{self.intercept!r}D + {self.slope!r}D * {self.trees.sql('one.features')}"
        )
        thresholds = ", ".join(f"{threshold!r}D" for threshold in self.thresholds)
        kinds = ", ".join(f"'{kind}'" for kind in PII_KINDS)
        return bind_variables(
            f"""transform(array_sort(outermost), one -> struct(
                array({kinds})[one.kind] AS kind, one.start AS start, one.stop AS stop,
                one.certain AS certain, one.score AS score
            ))""",
            # The struct's field order defines the sort order, and therefore span precedence.
            scored=f"""transform({candidates(text)}, one -> struct(
                one.start AS start, -one.stop AS reach, NOT one.certain AS doubtful,
                IF(one.certain, 0D, 1 / (1 + exp({log_odds}))) AS doubt, one.kind AS kind
            ))""",
            chosen=f"""array_sort(filter(
                scored, one -> NOT one.doubtful OR 1 - one.doubt >= array({thresholds})[one.kind]
            ))""",
            reached=prefix_scan("chosen.reach", "least({}, {})"),
            outermost="""transform(
                filter(chosen, (one, i) -> i = 0 OR NOT one.doubtful OR one.reach < reached[i - 1]),
                one -> struct(
                    one.start AS start, one.kind AS kind, -one.reach AS stop,
                    NOT one.doubtful AS certain, 1 - one.doubt AS score
                )
            )""",
        )


def _find_min_cost_threshold(
    probs: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Find the threshold with the lowest held-out cost. Ties go to the nearest to Bayes-optimal."""
    bayes_threshold = 1 / (1 + miss_cost)
    thresholds = np.append(np.linspace(0.05, 0.95, 19), bayes_threshold)
    predictions = probs >= thresholds[:, None]
    costs = miss_cost * (~predictions @ labels) + predictions @ (1 - labels)
    return float(
        thresholds[np.lexsort((np.abs(thresholds - bayes_threshold), costs))[0]]
    )


def fit_detector(
    labelled_df: DataFrame, max_examples: int = 50_000, miss_cost: float = 2.0
) -> PiiDetector:
    """Train on ``doc_id``, ``text`` and ground-truth ``spans`` (``kind``, ``start``, ``stop``).

    At most ``max_examples`` candidates are sampled. Candidates from a quarter of the documents are
    held out for score calibration and threshold selection, where a false negative costs
    ``miss_cost`` times as much as a false positive. Raises ``ValueError`` if the training set is
    empty or contains only one class.
    """
    kinds = ", ".join(f"'{kind}'" for kind in PII_KINDS)
    is_positive = f"""exists(spans, truth -> truth.kind = array({kinds})[kind]
        AND truth.start = start AND abs(truth.stop - stop) <= 1)"""
    candidates_df = materialize(
        labelled_df.selectExpr(
            "doc_id", "spans", f"inline({candidates(text_or_empty('text'))})"
        ).selectExpr(
            "xxhash64(doc_id, kind, start, stop) AS key",
            "kind",
            "features",
            f"int({is_positive} <=> true) AS label",
            f"pmod(xxhash64(doc_id), {_CALIBRATION_FOLDS}) = 0 AS held_out",
        )
    )
    rows = sorted(sample_by_hash(candidates_df, "key", max_examples).collect())
    release(candidates_df)
    if len({row.label for row in rows if not row.held_out}) < 2:
        raise ValueError("training needs both true and false candidates")
    _, kind_ids, features, labels, held_out = map(np.array, zip(*rows, strict=True))
    trees = BoostedTrees.fit(features[~held_out], labels[~held_out])
    kind_ids, labels, margins = (
        kind_ids[held_out],
        labels[held_out],
        trees.margins(features[held_out]),
    )
    design_matrix = np.column_stack([np.ones(len(margins)), margins])
    coefficients = fit_logistic(
        design_matrix, labels, np.ones(len(labels)), np.array([0.0, 1.0]), pull=1.0
    )
    probs = sigmoid(design_matrix @ coefficients)
    thresholds = tuple(
        _find_min_cost_threshold(
            probs[kind_ids == kind_id], labels[kind_ids == kind_id], miss_cost
        )
        for kind_id in range(len(PII_KINDS))
    )
    return PiiDetector(trees, *coefficients.tolist(), thresholds)


def detect_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Add or replace ``spans``: ``kind``, ``start``, exclusive ``stop``, ``certain`` and ``score``.

    Offsets are in code points from the start of the text, and spans may overlap. Null or empty text
    yields no spans. Rows are processed independently, so duplicate rows and empty DataFrames need
    no special handling.
    """
    return docs.withColumn("spans", expr(detector.spans(text_or_empty(text_column))))


def redact_pii(
    docs: DataFrame, detector: PiiDetector, text_column: str = "text"
) -> DataFrame:
    """Replace each detected span with a placeholder such as ``[EMAIL]``, preserving all other text.

    Overlapping spans are replaced once, using the first span's placeholder. Null text stays null.
    """
    # Take substrings from short chunks, since seeking to a code point scans everything before it.
    gap_text = bind_variables(
        f"""substr(
            array_join(slice(strips, first + 1, until div {_CHUNK_CHARS} - first + 1), ''),
            since % {_CHUNK_CHARS} + 1,
            until - since
        )""",
        first=f"since div {_CHUNK_CHARS}",
    )
    placeholders = ", ".join(f"'{kind}', '[{kind.upper()}]'" for kind in PII_KINDS)
    segment = bind_variables(
        f"IF(until < since, '', concat_ws('', {gap_text}, map({placeholders})[get(marked, at).kind]))",
        since="coalesce(get(covered, at - 1), 0)",
        until="coalesce(get(marked, at).start, length(whole))",
    )
    redacted = bind_variables(
        f"array_join(transform(sequence(0, size(marked)), at -> {segment}), '')",
        strips=f"regexp_extract_all(whole, '(?s).{{1,{_CHUNK_CHARS}}}', 0)",
        covered=prefix_scan("marked.stop", "greatest({}, {})"),
    )
    text = bind_variables(
        f"IF(size(marked) = 0, whole, {redacted})",
        whole=f"string({quoted(text_column)})",
        marked=detector.spans("coalesce(whole, '')"),
    )
    return docs.withColumn(text_column, expr(text))
