"""Card fraud detection: a small card-testing payment immediately followed by a large payment."""
