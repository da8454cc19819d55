"""Synthetic test corpora and pure-Python reference implementations for checking the operators."""

import random
from string import ascii_lowercase

from pyspark.sql.functions import lit

from tests.helpers import make_df

# Output and intermediate column names used by the operators, plus one name that needs quoting.
CLASHING_NAMES = (
    "id line node unit document position record split cut repeats own_key other_key matched "
    "bucket component score rejected host rule ruling verdict removed_lines removed_spans ids "
    "tokens rank row key slice sequence_id vector values n_links a.b"
).split()


def with_clashing_columns(df):
    return df.withColumns({name: lit("mine") for name in CLASHING_NAMES})


def preserves_clashing_columns(row: dict, *output_columns: str) -> bool:
    """Return whether all clashing columns except `output_columns` are unchanged."""
    return all(
        row[name] == "mine" for name in CLASHING_NAMES if name not in output_columns
    )


def make_documents_df(spark, rows):
    """Build a multi-partition (doc_id, text) DataFrame that includes all clashing columns."""
    return with_clashing_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(3)
    )


def random_words(
    rng: random.Random, count: int, letters: str = ascii_lowercase
) -> list[str]:
    return ["".join(rng.choices(letters, k=rng.randint(3, 8))) for _ in range(count)]


def random_text(rng: random.Random, count: int, letters: str = ascii_lowercase) -> str:
    return " ".join(random_words(rng, count, letters))


def replace_random_words(rng: random.Random, text: str, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index, word in zip(
        rng.sample(range(len(words)), num_edits), random_words(rng, num_edits)
    ):
        words[index] = word
    return " ".join(words)


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


def min_non_null_id(ids):
    """Return the smallest non-null ID, or None if there is none."""
    return min((value for value in ids if value is not None), default=None)
