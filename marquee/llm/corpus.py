"""Table schemas and tokenizers for the corpus jobs."""

import os

from marquee.llm.tokenization import Encoder
from marquee.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<double>")


def load_packing_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the byte-level BPE encoder (EOS id 0). The directory defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"),
        end_id=0,
    )


def load_export_encoder(tokenizer_dir: str | None = None) -> Encoder:
    """Load the BPE encoder with end-of-word markers (EOS id 1). The directory defaults to ``$TOKENIZER_DIR``."""
    return Encoder(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=1,
    )
