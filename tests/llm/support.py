"""Small synthetic corpora and plain Python reference implementations of the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from xxhash import xxh64_intdigest

from tests.support import create_arrow_table, create_df
from weirline.llm.corpus import SCHEMAS
from weirline.sources.tables import table_path

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "One TWO",
    "  leading and\ttrailing\x0bblanks\x0care\r\nno words  ",
    "no break　and\u0085other blanks\x1cstay\x00inside",
    "İstanbul Kelvin ÉCOLE 日本語 😀 é",
    "12345 !!! ???",
    "x" * 70_000,
    "ha " * 300,
]

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "document identity spans owner words classes kept n_words count bucket ticket shard slot score label "
    "fingerprint group length start offset row common piece"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "aeinrst", vocabulary: int = 400
) -> str:
    """Generate text in a synthetic language with a Zipf-like word distribution."""
    rng = random.Random(alphabet)
    lexicon = [
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(vocabulary)
    ]
    return " ".join(
        random.Random(seed).choices(
            lexicon, [1 / (rank + 2) for rank in range(vocabulary)], k=num_words
        )
    )


def create_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang])`` rows, adding ``CONFLICTING_COLUMNS`` to expose collisions."""
    docs = create_df(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    return docs.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def write_corpus(output_dir: Path, **tables: Iterable[tuple]) -> str:
    """Write the corpus tables and return their directory. Short rows are null-padded; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema),
            table_path(str(output_dir), name),
        )
    return str(output_dir)


def read_stored_rows(data_dir: str, table_name: str = "documents") -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(data_dir, table_name)).to_pylist()
    ]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_ascii(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def word_ngrams(words: Sequence[str], width: int) -> list[tuple[str, ...]]:
    return list(zip(*(words[offset:] for offset in range(width))))


def reference_substring_dedup(
    texts: Iterable[str | None], width: int = 20
) -> list[list[str]]:
    seen, deduped = set(), []
    for words in map(words_of, texts):
        removed_positions = set()
        for start, ngram in enumerate(word_ngrams(words, width)):
            if ngram in seen:
                removed_positions.update(range(start, start + width))
            seen.add(ngram)
        deduped.append(
            [
                word
                for position, word in enumerate(words)
                if position not in removed_positions
            ]
        )
    return deduped


def reference_simhash(text: str | None) -> int:
    words = words_of(lowercase_ascii(text))
    shingles = word_ngrams(words, min(3, len(words)))
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return sum(
        1 << 63 - bit
        for bit, votes in enumerate(zip(*hashes))
        if 2 * votes.count("1") > len(hashes)
    )


def reference_fingerprint_groups(
    fingerprints: Iterable[int], max_distance: int = 3
) -> list[set[int]]:
    """Find the connected components of fingerprints by brute-force pairwise Hamming distance."""
    unvisited, groups = set(fingerprints), []
    while unvisited:
        group = [unvisited.pop()]
        for member in group:
            neighbors = {
                other
                for other in unvisited
                if ((member ^ other) % 2**64).bit_count() <= max_distance
            }
            unvisited -= neighbors
            group += neighbors
        groups.append(set(group))
    return groups


def count_repeated_words(words: Sequence[str]) -> int:
    counts = Counter(word_ngrams(words, 5))
    repeat_starts = (
        start for start, ngram in enumerate(word_ngrams(words, 5)) if counts[ngram] > 1
    )
    return len({start + offset for start in repeat_starts for offset in range(5)})
