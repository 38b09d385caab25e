"""Detect credentials with regex patterns and a linear-chain conditional random field (CRF).

The CRF assigns each token a BIO (begin, inside, outside) tag based on its shape, context words and
file type, using Viterbi decoding. It is trained on excerpts from a bounded sample of documents,
with regex matches and injected synthetic keys as the positive labels. No shuffle is required.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, cycle

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from wicketlake.functions.shipping import register_pickle_by_value
from wicketlake.llm.adam import minimize
from wicketlake.llm.batches import lengths_to_offsets, map_text_batches
from wicketlake.llm.corpus import bounded_sample, excerpt, text_or_empty
from wicketlake.llm.crf import Crf
from wicketlake.llm.secret_examples import generate_examples
from wicketlake.llm.secret_tokens import NUM_TEMPLATES, VALUES_PER_TEMPLATE, Tokens

register_pickle_by_value(__name__)

# Rule-based matches are always reported. The span is the full match; group 1 is the secret value.
PATTERNS = {
    "assign": re.compile(
        r"""(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII,
    ),
    "access": re.compile(r"(AKIA[A-Z0-9]{12,})"),
    "hex": re.compile(r"([0-9a-f]{32,})"),
}
TAGGED = "tagged"
KINDS = (*PATTERNS, TAGGED)

_MIN_SECRET_LENGTH = 8
_OUTSIDE, _BEGIN, _INSIDE = range(3)
_LINES_PER_STEP = 500
_WEIGHT_DECAY = 0.03
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_rule: boolean>>"
_ARROW_SPAN = pa.struct(
    {"kind": pa.string(), "start": pa.int32(), "end": pa.int32(), "by_rule": pa.bool_()}
)


@dataclass(frozen=True)
class TrainingConfig:
    max_documents: int = 4000
    """Maximum number of documents sampled as context for the synthetic examples."""
    excerpt_length: int = 100
    lines: int = 8000
    steps: int = 200
    seed: int = 0


def fit_secret_tagger(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Crf:
    """Fit the CRF by maximum likelihood. If ``docs`` is empty, train on synthetic lines only."""
    excerpts = docs.select("doc_id", excerpt(config.excerpt_length).alias("text"))
    contexts = [
        row.text for row in bounded_sample(excerpts, config.max_documents).collect()
    ]
    lines = generate_examples(contexts, config.lines, config.seed)
    batches = cycle(map(_build_training_batch, batched(lines, _LINES_PER_STEP)))
    tagger = Crf.untrained(NUM_TEMPLATES * VALUES_PER_TEMPLATE, 3)
    parameters = [tagger.weights, tagger.transitions]

    def compute_gradients() -> list[np.ndarray]:
        loss_grads = tagger.gradients(*next(batches))
        return [
            grad + _WEIGHT_DECAY * param for grad, param in zip(loss_grads, parameters)
        ]

    minimize(parameters, compute_gradients, config.steps, rate=0.15)
    return tagger


def find_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add ``spans``, sorted by start and then ``KINDS`` order; empty for null or secret-free text.

    Each span has ``kind``, ``start`` and ``end`` (code points, end exclusive), and ``by_rule``.
    ``PATTERNS`` matches are always reported. CRF spans that they fully cover are dropped.
    """
    return docs.withColumn(
        "spans", map_text_batches(text_or_empty(), partial(scan, tagger), _SPANS_SCHEMA)
    )


def scan(tagger: Crf, texts: pa.StringArray) -> pa.ListArray:
    """Return the secret spans for each text in a batch."""
    predicted = _predict_byte_spans(tagger, texts)
    results = [[]] * len(texts)
    combined_pattern = "|".join(pattern.pattern for pattern in PATTERNS.values())
    candidates = np.flatnonzero(
        pc.match_substring_regex(texts, combined_pattern, ignore_case=True)
    )
    for text_idx in {*candidates, *predicted}:
        text = texts[text_idx].as_py()
        spans = [
            (kind, *match.span(), True) for kind, match in _find_pattern_matches(text)
        ]
        if text_idx in predicted:
            covered = np.zeros(len(text), bool)
            for _, start, end, _ in spans:
                covered[start:end] = True
            for start, end in (
                _byte_offsets(text).searchsorted(predicted[text_idx]).tolist()
            ):
                if not covered[start:end].all():
                    spans.append((TAGGED, start, end, False))
        results[text_idx] = sorted(
            spans, key=lambda span: (span[1], KINDS.index(span[0]))
        )
    return pa.array(results, pa.list_(_ARROW_SPAN))


def _find_pattern_matches(text: str) -> Iterator[tuple[str, re.Match]]:
    for kind, pattern in PATTERNS.items():
        for match in pattern.finditer(text):
            if len(match[1]) >= _MIN_SECRET_LENGTH:
                yield kind, match


def _byte_offsets(text: str) -> np.ndarray:
    """Return the UTF-8 byte offset of each character and of the end of the text."""
    return np.flatnonzero(np.frombuffer(f"{text} ".encode(), np.uint8) & 0xC0 != 0x80)


def _predict_byte_spans(
    tagger: Crf, texts: pa.StringArray
) -> dict[int, list[list[int]]]:
    """Return the start and end byte offsets of the predicted spans, keyed by text index."""
    tokens = Tokens.of(texts)
    tags = tagger.viterbi(tokens.features, tokens.line_lengths)
    is_continuation = (tags == _INSIDE) & (np.roll(tags, 1) != _OUTSIDE)
    is_continuation[lengths_to_offsets(tokens.line_lengths)[:-1]] = False
    spans = {}
    for token_idx in np.flatnonzero(tags):
        text_spans = spans.setdefault(tokens.owners[token_idx], [])
        if is_continuation[token_idx]:
            text_spans[-1][1] = tokens.ends[token_idx]
        else:
            text_spans.append([tokens.starts[token_idx], tokens.ends[token_idx]])
    return spans


def _build_training_batch(
    lines: Sequence[tuple[str, range]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the features, sequence lengths and ground-truth tags for the example lines."""
    tokens = Tokens.of(pa.array([text for text, _ in lines]))
    bounds = tokens.owners.searchsorted(np.arange(len(lines) + 1))
    tags = np.full(len(tokens.owners), _OUTSIDE)
    for (text, injected), first, stop in zip(lines, bounds, bounds[1:]):
        char_spans = [
            (injected.start, injected.stop),
            *(match.span(1) for _, match in _find_pattern_matches(text)),
        ]
        byte_spans = _byte_offsets(text)[np.array(char_spans)]
        for begin, end in first + tokens.starts[first:stop].searchsorted(byte_spans):
            if begin < end:
                tags[begin] = tags[begin] or _BEGIN
                tags[begin + 1 : end] = _INSIDE
    return tokens.features, tokens.line_lengths, tags
