"""Production settings for the corpus jobs. Vocabulary files are resolved in TOKENIZER_DIR."""

# Minimum quality classifier score required to keep a document.
MIN_QUALITY = 0.7

# Documents are assigned to folds by a checksum of their id. The held-out fold is never trained on.
FOLDS = 4
HELD_OUT_FOLD = 2

COUNTING_TOKENIZER = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512

CODEC_RANKS = "byte_bpe_multi_50k.tiktoken"

TRAINING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
SEQUENCE_END_ID = 1
FILE_END_ID = 2
