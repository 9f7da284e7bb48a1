"""SQL string helpers that map probabilities to class labels, confidences and explanations."""

from __future__ import annotations

from collections.abc import Sequence

FALSE_POSITIVE = "False Positive"
CANDIDATE = "Candidate"
CONFIRMED = "Confirmed"
UNCERTAIN = "Uncertain"
ERROR = "Error"

DEFAULT_THRESHOLD = 70

# Scoring service messages: an opening sentence per class, and a closing sentence chosen by the
# highest confidence threshold exceeded.
VERDICT_SENTENCES = {
    CONFIRMED: "Strong evidence suggests this is a confirmed exoplanet.",
    CANDIDATE: "Promising candidate with some characteristics of an exoplanet.",
    FALSE_POSITIVE: "Analysis suggests this is likely a false positive.",
}
TOP_FEATURE_SENTENCE = "The %s parameter was most influential in this classification."
CONFIDENCE_SENTENCES = {
    80: "High confidence in this classification.",
    60: "Moderate confidence in this classification.",
    0: "Lower confidence - additional data may be helpful.",
}
FAILURE_MESSAGE = "Prediction failed for this entry:"


def get_class_names(n_classes: int) -> Sequence[str]:
    """Return a model's class names in the order of its probability array."""
    known_classes = {
        2: (FALSE_POSITIVE, CONFIRMED),
        3: (FALSE_POSITIVE, CANDIDATE, CONFIRMED),
    }
    return known_classes.get(n_classes) or tuple(
        f"Class_{index}" for index in range(n_classes)
    )


def compute_confidence(probability: str) -> str:
    """Return the larger of a probability and its complement as a percentage, or 0 for null."""
    return f"coalesce(100 * greatest({probability}, 1 - {probability}), 0D)"


def classify_probability(probability: str) -> str:
    return (
        f"CASE WHEN {probability} > 0.5D THEN '{CONFIRMED}' "
        f"WHEN {probability} IS NOT NULL THEN '{FALSE_POSITIVE}' ELSE '{ERROR}' END"
    )


def classify_with_threshold(
    probability: str, threshold: str | int = DEFAULT_THRESHOLD
) -> str:
    """Return the predicted class, or ``UNCERTAIN`` if confidence is below ``threshold`` percent."""
    is_uncertain = (
        f"{probability} IS NOT NULL AND {compute_confidence(probability)} < {threshold}"
    )
    return f"IF({is_uncertain}, '{UNCERTAIN}', {classify_probability(probability)})"


def _class_array(n_classes: int) -> str:
    return (
        "array(" + ", ".join(f"'{name}'" for name in get_class_names(n_classes)) + ")"
    )


def argmax_class(probabilities: str, n_classes: int) -> str:
    """Return the class with the highest probability, breaking ties by lowest class index."""
    index = f"int(array_position({probabilities}, array_max({probabilities}))) - 1"
    return f"coalesce(get({_class_array(n_classes)}, {index}), '{ERROR}')"


def probability_map(probabilities: str, n_classes: int) -> str:
    """Map class names to probabilities, or return an empty map if the probabilities are missing."""
    by_class = f"map_from_arrays({_class_array(n_classes)}, {probabilities})"
    return f"IF(get({probabilities}, 0) IS NULL, map(), {by_class})"


def build_explanation(
    verdict: str, confidence_score: str, top_feature: str = "string(NULL)"
) -> str:
    """Build a message describing the class, the top feature (if given) and the confidence."""
    verdict_cases = " ".join(
        f"WHEN '{name}' THEN '{text}'" for name, text in VERDICT_SENTENCES.items()
    )
    confidence_cases = " ".join(
        f"WHEN {confidence_score} > {threshold} THEN '{text}'"
        for threshold, text in CONFIDENCE_SENTENCES.items()
    )
    feature_sentence = f"nvl2({top_feature}, format_string('{TOP_FEATURE_SENTENCE}', {top_feature}), NULL)"
    explanation = f"concat_ws(' ', CASE {verdict} {verdict_cases} END, {feature_sentence}, CASE {confidence_cases} END)"
    return f"IF({verdict} = '{ERROR}', '{FAILURE_MESSAGE}', {explanation})"
