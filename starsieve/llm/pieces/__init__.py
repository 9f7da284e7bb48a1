"""NumPy implementation of encoding and decoding with SentencePiece BPE models."""
