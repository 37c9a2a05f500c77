"""Jobs that turn crawled text and vectors into training data for language models."""
