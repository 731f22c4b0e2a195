"""Operator configuration shared by the query entry points and the corpus pipeline."""

import os

from pyspark.sql import functions as F

from ordermill.llm.mixing import Level, Mixture, map_column_values
from ordermill.llm.pieces import Vocabulary, load_vocabulary

SEED = 20240401

SHINGLE_WORDS = 3
MAX_DIFFERING_BITS = 3
MIN_PASSAGE_BYTES = 200
MERGE_DROPOUT = 0.1
TOKENIZER_FILE = "piece_bpe_32k.model"

SITE_RULES = {
    "net/": "block",
    "example.net/en/": "allow",
    "example.com/de/": "block",
    "org/fr/": "allow",
}

# Block adult, gambling and piracy sites and pages without prose, and allowlist known false positives.
URL_PATTERNS = {
    **dict.fromkeys(
        [
            "adult",
            "porn",
            "xxx",
            "escort",
            "casino",
            "poker",
            "betting",
            "warez",
            "torrent",
        ],
        "block",
    ),
    **dict.fromkeys(
        ["/wp-admin/", "/wp-login.php", "/cart?*add=", "/download/*.exe"], "block"
    ),
    **dict.fromkeys(["adult-education", "adult-learning"], "allow"),
}

# Maps each curated source to its domain. All other sources default to "web".
DOMAIN_OF_SOURCE = {
    **dict.fromkeys(["src1", "src2"], "books"),
    **dict.fromkeys(["src3", "src4", "src5"], "science"),
    **dict.fromkeys(["src6", "src7", "src8", "src9"], "news"),
}
DOMAIN_WEIGHTS = {"web": 0.5, "news": 0.2, "science": 0.15, "books": 0.15}
LANGUAGE_WEIGHTS = {"en": 0.5, "de": 0.17, "fr": 0.17, "es": 0.16}
OTHER_LANGUAGE_WEIGHT = 0.02


def training_mixture() -> Mixture:
    """Build a corpus-sized mixture by domain and language, weighting sources by the square root of their tokens."""
    levels = (
        Level(
            "domain",
            map_column_values("source", DOMAIN_OF_SOURCE, "web"),
            map_column_values("domain", DOMAIN_WEIGHTS, 0.0),
        ),
        Level(
            "lang",
            F.col("lang"),
            map_column_values("lang", LANGUAGE_WEIGHTS, OTHER_LANGUAGE_WEIGHT),
        ),
        Level("source", F.col("source"), F.sqrt("tokens")),
    )
    return Mixture(levels, max_epochs=2.0, seed=SEED)


def load_training_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not model_dir:
        raise RuntimeError(
            f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}"
        )
    return load_vocabulary(os.path.join(model_dir, TOKENIZER_FILE))
