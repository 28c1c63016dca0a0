"""Text data and helpers for the tests. All prose, junk and garbled text here is synthetic."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cache
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tests.made_up_feeds import frame
from tillbook.llm.tokenization import resolve_vocabulary_path

Document = tuple[int | None, str | None]

_SYLLABLES = ("ta", "ren", "mo", "lis", "ku", "ven", "dor", "pi", "sha", "el")
_STOP_WORDS = ("the", "of", "and", "a", "to", "in")

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    *(
        "score",
        "kept",
        "n_words",
        "n_tokens",
        "token_ids",
        "length",
        "offset",
        "start",
        "key",
    ),
    *(
        "row",
        "count",
        "label",
        "quality",
        "component_id",
        "block",
        "content",
        "words",
        "a.b",
    ),
)


def generate_text(
    seed: int, words: int = 120, syllables: Sequence[str] = _SYLLABLES
) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng, parts = Random(seed), []
    for i in range(words):
        word = "".join(rng.choices(syllables, k=rng.randint(1, 4)))
        word = rng.choice(_STOP_WORDS) if rng.random() < 0.3 else word
        separator = rng.choice([". ", ". ", ".\n"]) if i % 12 == 11 else " "
        parts.append((word.capitalize() if i % 12 == 0 else word) + separator)
    return "".join(parts).rstrip()


EDGE_CASE_TEXTS = (
    *(
        None,
        "",
        " ",
        " \t\r\n\x0b\x0c",
        "\n\n",
        "a",
        "One two",
        "12 345 ...",
        "\x00 \x1c\x1f\x85",
    ),
    "  two  spaces,   three\n\n and\ttabs \n",
    "It's <|endoftext|> here,  <|endoftext|>and <|startoftext|> <s> there</s>.",
    "Grüße İstanbul ΟΔΟΣ é ́ a  b  c 東京　タワー 🙂🙂 x y ▁ z",
    "=" * 3000 + "ab" * 900,
)
EDGE_CASE_DOCUMENTS: list[Document] = [
    *enumerate(EDGE_CASE_TEXTS, start=-3),
    *[(40, generate_text(1))] * 2,
    (40, generate_text(2)),
    (None, generate_text(3)),
    (2**62, generate_text(4, words=12_000)),
]


def create_documents_df(spark: SparkSession, rows: Iterable[Document]) -> DataFrame:
    """Create a two-partition documents DataFrame with extra columns to expose name collisions."""
    docs = frame(spark, "doc_id long, text string", list(rows)).repartition(2)
    return docs.select(
        "*", *[F.lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(resolve_vocabulary_path(name)))


def library_ids(tokenizer: str, text: str | None) -> list[int]:
    """Return reference token IDs by encoding the full text with the ``tokenizers`` library."""
    return _load_tokenizer(tokenizer).encode(text or "", add_special_tokens=False).ids
