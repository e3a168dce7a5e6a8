"""Python reference implementation of the toxicity model: feature extraction, tree traversal and isotonic regression."""

import math
from statistics import fmean

import numpy as np
import regex

from liftwatch.llm.toxicity_features import INSULTS, SECOND_PERSON


def is_disguised(word):
    return bool(
        regex.search(r"\pL[013457@$*]+\pL|^[@$]\pL|\pL\*\*|([a-z])\1\1", word.lower())
    )


def spelling(word):
    deobfuscated = regex.sub(
        r"([a-z])\1\1+",
        r"\1",
        word.lower().translate(str.maketrans("013457@$", "oieastas")),
    )
    return deobfuscated if is_disguised(word) else word.lower()


def features(text, weights):
    words = regex.findall(r"[\pL\pM\pN@$*]+", text)
    normalized_words = list(map(spelling, words))
    word_count = max(len(words), 1)
    word_weights = [weights.get(word, 0) for word in normalized_words]
    stem_weights = [
        weights.get(f"{word[:6]}-", 0) if len(word) > 6 else 0
        for word in normalized_words
    ]
    hostility = list(
        map(
            max,
            (word in INSULTS for word in normalized_words),
            word_weights,
            stem_weights,
        )
    )
    pronoun_indices = [
        i for i, word in enumerate(normalized_words) if word in SECOND_PERSON
    ]

    def summarize_weights(term_weights):
        return (
            sum(weight**2 for weight in term_weights) / word_count,
            *sorted([*term_weights, 0, 0], reverse=True)[:2],
        )

    return [
        sum(word in INSULTS for word in normalized_words) / word_count,
        *summarize_weights(word_weights),
        *summarize_weights(stem_weights),
        len(pronoun_indices) / word_count,
        max(
            (
                level / max(abs(i - j), 1)
                for i, level in enumerate(hostility)
                for j in pronoun_indices
            ),
            default=0,
        ),
        len(regex.findall(r"\p{Lu}", text)) / max(sum(map(len, words)), 1),
        sum(word.isupper() and len(word) > 2 for word in words) / word_count,
        (text.count("!") + text.count("?")) / word_count,
        len(regex.findall("[!?#%&*]{2,}", text)) / word_count,
        sum(map(is_disguised, words)) / word_count,
    ]


def evaluate_tree(tree, feature_values):
    """Return a tree's prediction by traversing its debug string, skipping branches whose condition is false."""
    skip_depth = math.inf
    for line in tree.toDebugString.splitlines()[1:]:
        depth = len(line) - len(line.lstrip())
        tokens = line.rstrip(")").split()
        if depth <= skip_depth:
            if tokens[0] == "Predict:":
                return float(tokens[1])
            skip_depth = (
                math.inf
                if (feature_values[int(tokens[2])] <= float(tokens[4]))
                == (tokens[0] == "If")
                else depth
            )


def score(model, feature_values):
    margin = sum(
        weight * evaluate_tree(tree, feature_values)
        for tree, weight in zip(model.trees.trees, model.trees.treeWeights)
    )
    raw_prob = 1 / (1 + math.exp(-2 * margin))
    return (
        0.999
        * np.interp(
            raw_prob, model.calibration.boundaries, model.calibration.predictions
        )
        + 0.001 * raw_prob
    )


def isotonic_fit(points):
    """Fit isotonic regression by the max-min formula: max over a <= x of min over b >= x of the mean on [a, b]."""
    x_values = sorted({x for x, _ in points})
    means = {
        (a, b): fmean(y for x, y in points if a <= x <= b)
        for a in x_values
        for b in x_values
        if a <= b
    }
    return {
        x: max(min(means[a, b] for b in x_values if b >= x) for a in x_values if a <= x)
        for x in x_values
    }
