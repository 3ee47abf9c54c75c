"""Score text quality using weak supervision.

Each rule votes good, votes bad or abstains. Expectation-maximization (EM) estimates each rule's
accuracy on good and bad texts from rule agreement alone (Dawid and Skene, 1979), and texts are
filtered on their posterior probability of being good. An unreliable rule can therefore be outvoted,
whereas a chain of filters would drop the text.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, exp, expr, get, lit, struct, when

from roadpace.llm.frames import unique_column_name
from roadpace.llm.text_signals import compute_text_signals

# Limits the vote patterns collected to the driver during fitting to 3 ** MAX_RULES.
MAX_RULES = 12
# Prior pseudocounts (bad, abstain, good) for each rule on good texts, reversed for bad texts. They
# smooth rules that rarely vote and break the symmetry between the two classes. Abstentions dominate
# because even a bad text has only some of the defects.
_PRIOR_VOTES = np.array([0.1, 1.2, 0.7])
_MOST_ITERATIONS, _TOLERANCE = 500, 1e-9


@dataclass(frozen=True)
class Rule:
    """A pair of SQL predicates on ``compute_text_signals`` output; abstains if neither holds."""

    name: str
    bad: str = "false"
    good: str = "false"

    def vote(self) -> Column:
        """Return the rule's vote: -1 for bad, 1 for good and 0 for abstain."""
        return when(expr(self.bad), -1).when(expr(self.good), 1).otherwise(0)


# The absence of one defect is weak evidence of quality, so defect rules only vote bad or abstain.
RULES = (
    Rule("symbols", bad="n_symbols > 0.08 * word_chars"),
    Rule("letterless_words", bad="n_letterless_words > 0.3 * n_words"),
    Rule("capitals", bad="n_upper_words > 0.4 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    Rule("word_length", bad="word_chars NOT BETWEEN 2.5 * n_words AND 14 * n_words"),
    Rule("too_short", bad="n_words < 20"),
    Rule(
        "plain_words", "n_plain_words < 0.6 * n_words", "n_plain_words > 0.85 * n_words"
    ),
    Rule(
        "vocabulary", "n_top_word > 2 + 0.25 * n_words", "n_top_word < 0.15 * n_words"
    ),
    Rule(
        "sentences",
        bad="n_words >= 50 AND n_sentence_ends < 0.01 * n_words",
        good="n_sentence_ends > 0.03 * n_words AND n_sentence_ends < 0.3 * n_words",
    ),
)
# Hard filter: text that is too short to score or too repetitive is rejected regardless of votes.
BASE_FAILED = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"


@dataclass(frozen=True)
class LabelModel:
    """The class prior and each rule's vote probabilities (bad, abstain, good).

    Probabilities are estimated per class, in ``on_good`` and ``on_bad``. With a single accuracy for
    both, a rule that almost always votes good would look perfect on a mostly good corpus.
    """

    rules: tuple[Rule, ...]
    good_share: float
    on_good: np.ndarray
    on_bad: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each rule's estimated accuracy, excluding abstentions."""
        p_good = self.good_share * self.on_good
        p_bad = (1 - self.good_share) * self.on_bad
        correct = p_good[:, 2] + p_bad[:, 0]
        wrong = p_good[:, 0] + p_bad[:, 2]
        return dict(
            zip(
                (rule.name for rule in self.rules),
                (correct / (correct + wrong)).tolist(),
            )
        )

    def log_odds(self) -> tuple[float, np.ndarray]:
        """Return the prior log odds of good text and the log-likelihood ratio per rule and vote."""
        prior_log_odds = np.log(self.good_share / (1 - self.good_share))
        return float(prior_log_odds), np.log(self.on_good / self.on_bad)

    def posterior(self) -> Column:
        """Return the posterior probability that a text is good, given the rules' votes."""
        log_odds, log_ratios = self.log_odds()
        for rule, rule_log_ratios in zip(self.rules, log_ratios.tolist()):
            log_odds += get(lit(rule_log_ratios), rule.vote() + 1)
        return 1 / (1 + exp(-log_odds))


def fit_label_model(signals_df: DataFrame, rules: Sequence[Rule] = RULES) -> LabelModel:
    """Estimate the rules' accuracies from their votes on all rows, without ground-truth labels.

    Spark counts each distinct vote pattern, and EM runs on those counts on the driver. Rows are not
    deduplicated. Empty input returns the priors.
    """
    if not 0 < len(rules) <= MAX_RULES:
        raise ValueError(f"give between 1 and {MAX_RULES} rules")
    vote_pattern = array(*(rule.vote() for rule in rules)).alias("votes")
    vote_counts = sorted(signals_df.groupBy(vote_pattern).count().collect())
    votes = np.array([row.votes for row in vote_counts]).reshape(
        len(vote_counts), len(rules), 1
    )
    one_hot = votes == [-1, 0, 1]
    weights = np.array([row["count"] for row in vote_counts], float)

    def m_step(good: np.ndarray, bad: np.ndarray) -> LabelModel:
        good_counts = np.tensordot(good, one_hot, 1) + _PRIOR_VOTES
        bad_counts = np.tensordot(bad, one_hot, 1) + _PRIOR_VOTES[::-1]
        probs = (
            counts / counts.sum(axis=1, keepdims=True)
            for counts in (good_counts, bad_counts)
        )
        return LabelModel(
            tuple(rules), (good.sum() + 1) / (good.sum() + bad.sum() + 2), *probs
        )

    model = m_step(0 * weights, 0 * weights)
    posterior = 0 * weights
    for _ in range(_MOST_ITERATIONS):
        prior, log_ratios = model.log_odds()
        previous = posterior
        posterior = 1 / (1 + np.exp(-prior - np.tensordot(one_hot, log_ratios)))
        model = m_step(weights * posterior, weights * (1 - posterior))
        if np.abs(posterior - previous).max(initial=0) < _TOLERANCE:
            break
    return model


def score_quality(
    signals_df: DataFrame, model: LabelModel, min_quality: float = 0.5
) -> DataFrame:
    """Add ``quality`` (the posterior), ``base_failed`` and ``kept`` columns to ``signals_df``.

    A row is kept if it does not match ``BASE_FAILED`` and its quality is at least ``min_quality``.
    Null or empty text has no words and is rejected. Duplicate rows get identical scores, and empty
    input yields empty output. Other columns are preserved unless an added column has the same name.
    """
    quality = model.posterior()
    base_failed = expr(BASE_FAILED)
    passes_filter = ~base_failed & (quality >= min_quality)
    return signals_df.withColumns(
        {"quality": quality, "base_failed": base_failed, "kept": passes_filter}
    )


def filter_by_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_quality: float = 0.5
) -> DataFrame:
    """Fit a label model on ``docs`` and return the rows ``score_quality`` keeps, schema unchanged.

    The texts are scanned twice, once to fit and once to score, and are never persisted or shuffled.
    """
    row_col = unique_column_name(docs, "row")
    signals_df = compute_text_signals(docs.select(struct("*").alias(row_col), "text"))
    model = fit_label_model(compute_text_signals(docs.select("text")), rules)
    return (
        score_quality(signals_df, model, min_quality)
        .filter("kept")
        .select(f"{row_col}.*")
    )
