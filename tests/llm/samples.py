"""Sample data for the corpus tests. All texts are synthetic."""

import random

from hypothesis import strategies as st
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "same words twice",
    "same words twice",
    "it's   they're\n\n we'll   x \r\n",
    "a <|endoftext|> b<|endoftext|><|endof",
    "naïve 日本語のテキスト 🙂🙂 हिन्दी 12345",
    "x" * 3000 + " " + "-" * 700,
]
# Fragments that are hard to tokenize when adjacent.
EDGE_CASE_TEXT_STRATEGY = st.lists(
    st.sampled_from(
        [
            " ",
            "  ",
            "\n",
            "\t",
            " ",
            "　",
            "\x1f",
            "\x85",
            "'",
            "'re",
            "'ll",
            "'s",
            "the",
            "aa",
            "é",
            "語",
        ]
        + ["🙂", "1", "000", "...", "--", "<|endoftext|>", "<|", "ing", "A"]
    )
    | st.text(max_size=3),
    max_size=12,
).map("".join)


def generate_text(
    seed: int, n_words: int, syllables: str = "ta ko ri men sul ve da nor pi la the and"
) -> str:
    """Generate ``n_words`` random words of one to four syllables each."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: list[str | None], **columns: list
) -> DataFrame:
    """Build a documents DataFrame, with ids numbered from 0 unless ``doc_id`` is provided."""
    defaults = {
        "doc_id": range(len(texts)),
        "text": texts,
        "lang": [None] * len(texts),
        "source": ["a"] * len(texts),
    }
    rows = list(zip(*(defaults | columns).values(), strict=True))
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add placeholder columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: lit("mine") for name in (*names, "odd.name")})
