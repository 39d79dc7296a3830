"""Personal data (PII) detection that combines regex patterns with a character-level BiLSTM-CRF.

The network processes every text in full, in overlapping windows, so texts of any length fit fixed-shape batches. Each
window is checked for spans. Adjacent windows that contain spans are merged into a segment: each character takes its
scores from the window whose core contains it, and a single Viterbi pass over the segment produces the final spans.
"""

from __future__ import annotations

import re
import string
from collections import defaultdict
from collections.abc import Iterator
from random import Random
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from martwright.llm.arrays import (
    CHUNK_BYTES,
    equal_runs,
    lengths_to_offsets,
    slice_by_weight,
    text_chunks,
    utf8_texts,
)
from martwright.llm.columns import text_or_empty
from martwright.llm.lstm_crf import (
    Network,
    viterbi_decode,
    compute_emissions,
    fit,
    has_span,
    initial_network,
)
from martwright.llm.personal_patterns import (
    BASE_KINDS,
    LOCAL_PART_CHARS,
    NUMBER_PATTERNS,
    Span,
    find_base_spans,
    find_emails,
    is_plausible,
)
from martwright.llm.sizing import bounded_sample
from martwright.sources.scratch import ScratchSpace

MAX_TEACHING_DOCUMENTS = 5_000
MAX_EXAMPLES = 8_000

# Each window scores its core. The margins on either side overlap the adjacent windows and provide context.
WINDOW_CORE = 384
WINDOW_MARGIN = 32
_WINDOWS_PER_BATCH = 768
_EXAMPLE_CHARS = 80

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]

# ASCII characters map to their code points. Non-ASCII letters share one code, and all other characters share another.
_OTHER_LETTER, _OTHER = 128, 129
_CHAR_CODES = np.array(
    [
        *range(128),
        *(_OTHER - chr(code_point).isalpha() for code_point in range(128, 2**16)),
    ],
    np.uint8,
)

_ACCENTED_LETTERS = "".join(
    letter for letter in map(chr, range(0xC0, 0x250)) if letter.isalpha()
)
_SECRET_PATTERN = re.compile(
    r"""(?:token|key|secret|password)\s?[=:]\s?["']?([\w+/-]{16,})""", re.IGNORECASE
)

# (kind, start, end, by_pattern): a span and whether a pattern matched it.
Finding = tuple[str, int, int, bool]


class Tagger(NamedTuple):
    """A network and its labels. Each nonzero tag ``i`` corresponds to ``kinds[i - 1]``."""

    kinds: tuple[str, ...]
    network: Network


def find_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return ``doc_id`` and ``spans`` for each row of ``docs``, regardless of id. Null and empty texts have no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag. Pattern
    matches are always included. Predicted spans are added if they pass validation and are not fully covered by pattern
    matches. Spans are sorted by start, then by kind: email, ip, card, phone, then other kinds alphabetically.
    """
    spans_type = pa.list_(pa.struct([*_SPAN_FIELDS, ("by_pattern", pa.bool_())]))

    def detect_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, chunk in text_chunks(batches):
            spans = _detect_findings(
                [text.decode(errors="replace") for text in chunk], tagger
            )
            yield pa.record_batch({"doc_id": ids, "spans": pa.array(spans, spans_type)})

    output_schema = "doc_id long, spans array<struct<kind string, start long, end long, by_pattern boolean>>"
    return utf8_texts(docs).mapInArrow(detect_batches, output_schema)


def redact_personal_data(docs: DataFrame, tagger: Tagger) -> DataFrame:
    """Return every row of ``docs`` with each :func:`find_personal_data` span in ``text`` replaced by ``[kind]``.

    Overlapping spans are merged into the first span's placeholder. Null and empty texts and all other columns are
    unchanged. This is a narrow transformation and does not shuffle.
    """

    def redact_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column_index, utf8 = batch.schema.get_field_index("text"), batch[
                "text"
            ].cast(pa.large_binary()).fill_null(b"")
            for rows in slice_by_weight(pc.binary_length(utf8).to_numpy(), CHUNK_BYTES):
                texts = [
                    text.decode(errors="replace") for text in utf8[rows].to_pylist()
                ]
                original = batch["text"][rows]
                redacted = pa.array(
                    map(_redact_text, texts, _detect_findings(texts, tagger)),
                    original.type,
                )
                yield batch[rows].set_column(
                    column_index,
                    batch.field(column_index),
                    pc.if_else(original.is_null(), original, redacted),
                )

    return docs.mapInArrow(redact_batches, docs.schema)


def train_tagger(
    labelled: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    hidden: int = 10,
    steps: int = 400,
) -> Tagger:
    """Train a tagger on rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``), with arbitrary kinds.

    Nulls are treated as empty. If there are no spans, the tagger has no kinds and predicts nothing.

    :param max_examples: maximum number of 80-character training excerpts collected to the driver. Excerpts are sampled
        around spans and at random positions.
    """

    def extract_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if excerpts := [
                excerpt
                for row in batch.to_pylist()
                for excerpt in _sample_excerpts(row["text"], row["spans"] or [])
            ]:
                yield pa.RecordBatch.from_pylist(excerpts)

    docs = labelled.select(text_or_empty().alias("text"), "spans")
    excerpts = docs.mapInArrow(extract_excerpts, "text string, kinds array<string>")
    examples = excerpts.orderBy(xxhash64("text"), "kinds").limit(max_examples).toArrow()
    char_labels = examples["kinds"].to_pylist()
    kinds = sorted({kind for labels in char_labels for kind in labels} | {""})

    random = np.random.default_rng(0)
    network = initial_network(
        _char_families(), len(kinds), embedding=8, hidden=hidden, random=random
    )
    if len(kinds) > 1:
        codes = np.column_stack(
            [_encode_chars(text) for text in examples["text"].to_pylist()]
        )
        fit(network, codes, np.searchsorted(kinds, char_labels).T, steps, random)
    return Tagger(tuple(kinds[1:]), network)


def label_by_patterns(
    docs: DataFrame, max_documents: int = MAX_TEACHING_DOCUMENTS
) -> DataFrame:
    """Generate weakly labelled training rows from at most ``max_documents`` document ids, sampled by hash.

    Labels come from the base patterns, email addresses with accented letters and secret assignments. Some values are
    then augmented into formats that those patterns miss, so the tagger learns to generalize beyond them.
    """

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, chunk in text_chunks(batches):
            texts, spans = zip(
                *(_label_text(text.decode(errors="replace")) for text in chunk)
            )
            yield pa.record_batch(
                {
                    "text": texts,
                    "spans": pa.array(spans, pa.list_(pa.struct(_SPAN_FIELDS))),
                }
            )

    sample = bounded_sample(
        docs.select("doc_id"), max_documents, ScratchSpace(docs.sparkSession)
    )
    texts = utf8_texts(docs).join(sample, "doc_id", "left_semi")
    return texts.mapInArrow(
        label_batches,
        "text string, spans array<struct<kind string, start long, end long>>",
    )


def predict_spans(texts: list[str], tagger: Tagger) -> list[list[Span]]:
    """Return the spans on the tagger's Viterbi path for each text."""
    windows = [_split_into_windows(text) for text in texts]
    window_offsets = lengths_to_offsets([len(text_windows) for text_windows in windows])
    windows, transitions = np.concatenate(windows), tagger.network.transitions
    core_emissions: dict[int, np.ndarray] = {}
    for start in range(0, len(windows), _WINDOWS_PER_BATCH):
        emissions = compute_emissions(
            tagger.network, windows[start : start + _WINDOWS_PER_BATCH].T
        )
        for window in np.flatnonzero(has_span(emissions, transitions)):
            core_emissions[start + window] = emissions[
                WINDOW_MARGIN:-WINDOW_MARGIN, :, window
            ].copy()

    positive_windows = np.array(list(core_emissions), np.int64)
    text_indices = np.searchsorted(window_offsets, positive_windows, side="right") - 1
    segments_by_length = defaultdict(list)
    for segment in equal_runs(
        positive_windows - np.arange(len(positive_windows)) + text_indices
    ):
        segments_by_length[segment.stop - segment.start].append(segment)

    spans: list[list[Span]] = [[] for _ in texts]
    for segments in segments_by_length.values():
        segment_emissions = [
            np.concatenate(
                [core_emissions[window] for window in positive_windows[segment]]
            )
            for segment in segments
        ]
        for segment, tags in zip(
            segments, viterbi_decode(np.stack(segment_emissions, axis=2), transitions).T
        ):
            text_index = text_indices[segment.start]
            offset = (
                int(positive_windows[segment.start] - window_offsets[text_index])
                * WINDOW_CORE
            )
            for run in equal_runs(tags[: len(texts[text_index]) - offset]):
                if tag := tags[run.start]:
                    spans[text_index].append(
                        (tagger.kinds[tag - 1], offset + run.start, offset + run.stop)
                    )
    return spans


def _detect_findings(texts: list[str], tagger: Tagger) -> list[list[Finding]]:
    kind_order = {
        kind: index
        for index, kind in enumerate(dict.fromkeys([*BASE_KINDS, *tagger.kinds]))
    }

    def merge_spans(text: str, predicted_spans: list[Span]) -> list[Finding]:
        spans = [(*span, True) for span in find_base_spans(text)]
        pattern_mask = np.zeros(len(text), bool)
        for _, start, end, _ in spans:
            pattern_mask[start:end] = True
        for kind, start, end in predicted_spans:
            if not pattern_mask[start:end].all() and is_plausible(
                kind, text[start:end]
            ):
                spans.append((kind, start, end, False))
        return sorted(spans, key=lambda span: (span[1], kind_order[span[0]], span[2]))

    return list(map(merge_spans, texts, predict_spans(texts, tagger)))


def _redact_text(text: str, findings: list[Finding]) -> str:
    parts, cursor = [], 0
    for kind, start, end, _ in findings:
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind}]"]
        cursor = max(cursor, end)
    return "".join([*parts, text[cursor:]])


def _encode_chars(text: str) -> np.ndarray:
    return _CHAR_CODES.take(np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip")


def _char_families() -> np.ndarray:
    families = np.arange(_OTHER + 1)
    lowercase_letters = string.ascii_lowercase + chr(_OTHER_LETTER)
    for chars in (
        string.digits,
        string.ascii_uppercase,
        lowercase_letters,
        string.whitespace,
    ):
        families[list(map(ord, chars))] = ord(chars[0])
    return families


def _split_into_windows(text: str) -> np.ndarray:
    """Encode the text as overlapping windows, one per row, padding both ends with newlines."""
    n_windows = max(-(-len(text) // WINDOW_CORE), 1)
    padded = _encode_chars(
        ("\n" * WINDOW_MARGIN + text).ljust(
            n_windows * WINDOW_CORE + 2 * WINDOW_MARGIN, "\n"
        )
    )
    return np.ndarray(
        (n_windows, WINDOW_CORE + 2 * WINDOW_MARGIN),
        np.uint8,
        padded,
        strides=(WINDOW_CORE, 1),
    )


def _sample_excerpts(text: str, spans: list[dict]) -> Iterator[dict]:
    """Yield one random excerpt and one around each span, with per-character labels that are empty outside spans."""
    random, margin = Random(text), _EXAMPLE_CHARS
    padded = "\n" * margin + text + "\n" * margin
    char_labels = [""] * len(padded)
    starts = [random.randint(0, max(len(text) - _EXAMPLE_CHARS, 0))]
    for span in spans:
        if (
            span
            and span["kind"]
            and 0 <= (span["start"] or 0) < (span["end"] or 0) <= len(text)
        ):
            start, end = span["start"] or 0, span["end"]
            char_labels[margin + start : margin + end] = [span["kind"]] * (end - start)
            starts.append(
                random.randint(*sorted([end + 4 - _EXAMPLE_CHARS, start - 12]))
            )
    for start in starts:
        excerpt = slice(margin + start, margin + start + _EXAMPLE_CHARS)
        yield {"text": padded[excerpt], "kinds": char_labels[excerpt]}


def _label_text(text: str) -> tuple[str, list[Span]]:
    """Label spans by pattern, augment some of their values, and return the resulting text and spans.

    The network cannot learn a checksum, so all card-length numbers are labelled. They are validated at inference time.
    """
    candidates = [span for span in find_base_spans(text) if span[0] in ("ip", "phone")]
    candidates += find_emails(text, LOCAL_PART_CHARS + _ACCENTED_LETTERS)
    candidates += [
        ("card", *match.span())
        for match in NUMBER_PATTERNS["card"].finditer(text)
        if 14 <= len(match[0]) <= 23
    ]
    candidates += [
        ("secret", *match.span(1)) for match in _SECRET_PATTERN.finditer(text)
    ]

    random = Random(text)
    parts = []
    spans = []
    cursor = 0
    offset_shift = 0
    for kind, start, end in sorted(candidates, key=lambda span: (span[1], -span[2])):
        if start >= cursor:
            value = (
                _augment_value(kind, text[start:end], random)
                if random.random() < 0.4
                else text[start:end]
            )
            parts += [text[cursor:start], value]
            spans.append(
                (kind, start + offset_shift, start + offset_shift + len(value))
            )
            cursor = end
            offset_shift = offset_shift + len(value) - (end - start)
    return "".join([*parts, text[cursor:]]), spans


def _augment_value(kind: str, value: str, random: Random) -> str:
    digits = re.sub("[^0-9]", "", value)
    match kind:
        case "email":
            return value.replace("@", random.choice(["[at]", "(at)", " [at] "]))
        case "phone":
            national_parts = digits[-10:-7], digits[-7:-4], digits[-4:]
            return random.choice(["({}) {}-{}", "{}-{}-{}"]).format(*national_parts)
        case "card":
            return random.choice(" -/").join(re.findall(".{1,4}", digits))
    return value
