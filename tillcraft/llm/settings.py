"""Default settings for the queries and the corpus pipeline."""

import os

from tillcraft.errors import Refused
from tillcraft.llm.mixing import Mixture
from tillcraft.llm.tokens import Tokenization

# The few curated sources are heavily upweighted relative to their size, and repeated for up to three epochs.
TRAINING_MIXTURE = Mixture(
    weights={
        "domain": {"web": 0.55, "books": 0.3, "news": 0.15},
        "lang": {"en": 5, "de": 2, "fr": 2, "es": 2},
        "source": {"src0": 4},
    },
    domains={
        "src1": "books",
        "src2": "books",
        "src3": "books",
        "src4": "news",
        "src5": "news",
    },
    max_epochs=3,
    seed=17,
)


def default_tokenization(tokenizer_folder: str | None = None) -> Tokenization:
    """Return settings for the word-level BPE in ``tokenizer_folder``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_folder = tokenizer_folder or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_folder:
        raise Refused("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return Tokenization(
        os.path.join(tokenizer_folder, "word_bpe_49k.json"), end_id=2, word_by_word=True
    )
