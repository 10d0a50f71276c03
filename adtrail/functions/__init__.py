"""Column builders (tokenizer, validity, text) and the small HTML helper."""
