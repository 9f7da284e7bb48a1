"""Format conversations made of typed content parts for training."""
