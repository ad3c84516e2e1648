"""Operations on text and vector collections that prepare training data for language models."""
