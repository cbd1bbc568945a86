"""PII detection and redaction.

Regex patterns detect fixed-format entities. A semi-Markov conditional random field (CRF) detects the rest: obfuscated
email addresses, national phone numbers, secrets, account numbers, names with titles, street addresses and birth dates.
"""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from quayside.llm import pii_patterns, semi_crf
from quayside.llm.batches import map_batches, slice_text_batches, select_texts
from quayside.llm.pii_examples import Example, generate_synthetic_examples
from quayside.llm.pii_features import ANCHOR, FEATURE_BITS, CandidateGenerator
from quayside.llm.pii_patterns import Span, find_pattern_spans
from quayside.llm.semi_crf import SemiCrf

ENTITY_TYPES = (
    *pii_patterns.KINDS,
    "secret",
    "ssn",
    "iban",
    "name",
    "address",
    "birthdate",
)
NUM_SYNTHETIC_EXAMPLES = 4000


def fit_pii(examples: Iterable[Example] | None = None) -> SemiCrf:
    """Train the PII model on short span-labelled texts (synthetic by default). Training is deterministic."""
    generator = CandidateGenerator(block_tokens=2**31)
    sequences = []
    for text, spans in (
        generate_synthetic_examples(NUM_SYNTHETIC_EXAMPLES)
        if examples is None
        else examples
    ):
        for (lattice,), starts, ends in generator.stretches(text):
            aligned_spans = [
                span for span in spans if span.start in starts and span.end in ends
            ]
            segments = [
                (
                    np.searchsorted(starts, start),
                    np.searchsorted(ends, end) + 1,
                    ENTITY_TYPES.index(kind) + 1,
                )
                for kind, start, end in aligned_spans
            ]
            sequences.append((lattice, segments))
    return semi_crf.train(sequences, 2**FEATURE_BITS, len(ENTITY_TYPES))


def find_pii(docs: DataFrame, model: SemiCrf, redact: bool = False) -> DataFrame:
    """Return each row's ``doc_id`` and PII ``spans``, sorted in ``ENTITY_TYPES`` order and then by start offset.

    Each span has a ``kind``, a ``start`` and exclusive ``end`` in code points, and a ``learned`` flag that is true for
    model predictions and false for regex matches. Empty texts have no spans. If ``redact`` is set, a ``text`` column
    is appended with the spans replaced by '[KIND]'.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        local_model = SemiCrf(*broadcast_model.value)
        generator = CandidateGenerator()
        for batch in slice_text_batches(batches):
            # Texts without an anchor are safe to skip because every regex pattern also requires one.
            candidate_texts = pc.if_else(
                pc.match_substring_regex(batch["text"], ANCHOR), batch["text"], ""
            ).to_pylist()
            spans = [
                detect_spans(text, local_model, generator) if text else []
                for text in candidate_texts
            ]
            redacted_columns = (
                [list(map(redacted, batch["text"].to_pylist(), spans))]
                if redact
                else []
            )
            yield [batch["doc_id"], spans, *redacted_columns]

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, learned: boolean>>"
    return map_batches(
        select_texts(docs),
        scan_partition,
        f"{schema}, text string" if redact else schema,
    )


def detect_spans(
    text: str, model: SemiCrf, generator: CandidateGenerator
) -> list[tuple[str, int, int, bool]]:
    """Return all regex matches, plus predicted spans that add coverage and overlap no match of the same entity type."""
    pattern_spans = find_pattern_spans(text)
    type_mask = np.zeros(len(text), np.uint16)
    for kind, start, end in pattern_spans:
        type_mask[start:end] |= 1 << ENTITY_TYPES.index(kind)
    spans = [(*span, False) for span in pattern_spans]
    for kind, start, end in predict_spans(text, model, generator):
        if (
            not type_mask[start:end].all()
            and not (type_mask[start:end] & 1 << ENTITY_TYPES.index(kind)).any()
        ):
            spans.append((kind, start, end, True))
    return sorted(spans, key=lambda span: (ENTITY_TYPES.index(span[0]), span[1]))


def predict_spans(
    text: str, model: SemiCrf, generator: CandidateGenerator
) -> Iterator[Span]:
    for blocks, starts, ends in generator.stretches(text):
        for start_token, end_token, label in model.decode(blocks):
            yield Span(
                ENTITY_TYPES[label - 1],
                int(starts[start_token]),
                int(ends[end_token - 1]),
            )


def redacted(text: str, spans: Iterable[tuple]) -> str:
    """Replace each span with '[KIND]'. Overlapping spans are merged and take the entity type of the first."""
    parts, position = [], 0
    for kind, start, end, *_ in sorted(spans, key=lambda span: (span[1], -span[2])):
        if start >= position:
            parts += [text[position:start], f"[{kind.upper()}]"]
        position = max(position, end)
    return "".join([*parts, text[position:]])
