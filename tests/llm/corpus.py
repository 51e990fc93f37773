"""Small test corpora. All texts are synthetic, including the toxic and malformed ones."""

import random
import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

INSULTS = ["idiot", "stupid", "moron", "loser"]
SYLLABLES = {
    "aa": "ka ri to mu ne sa yo hi wa".split(),
    "bb": "sch ung ein ber ück ach ter lä".split(),
    "cc": "eau oi que ré lle on ç aux".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "one",
    "Two  Words",
    "\0 nul\0byte \x1c separators\x1f",
    "no break   space  　 wide\u0085 next  line",
    "ÉCOLE École école İ ß 😀😀 日本語のテキスト، عربى",
    "it's we'll 'tis don't. I'M 12,345.67; x!?y a...b",
    "a<|endoftext|>b  <|endoftext|> <|endoftext|",
    "line\n\nline\r\nline\n \n \nline",
    "12345 67890 #*$%&|<>",
    "x" * 5000,
    "again " * 300,
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def generate_prose(seed: int, num_words: int, language: str = "aa") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def generate_repetitive_text(
    seed: int, num_words: int, vocabulary: Sequence[str]
) -> str:
    """Generate text from a vocabulary small enough that passages repeat by chance."""
    return " ".join(random.Random(seed).choices(vocabulary, k=num_words))


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a very long text, duplicate texts and rows, and shared, null or extreme IDs."""
    duplicate_text = generate_prose(1, 60)
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_prose(2, 40_000), duplicate_text]),
        (50, duplicate_text),
        (50, duplicate_text),
        (50, generate_prose(3, 60)),
    ]
    rows += [(None, duplicate_text), (None, generate_prose(4, 60)), (None, None)]
    return [
        *rows,
        (-(2**63), generate_prose(5, 30)),
        (2**63 - 1, generate_prose(5, 40)),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    return spark.createDataFrame(
        list(rows), f"doc_id long, text string {extra_schema}"
    ).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add the columns in ``names``, plus some with positional, dotted or duplicate names. Each holds its own name."""
    return docs.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in [*names, "_0", "_1", "a.b", "twice", "twice"]
        ),
    )
