"""Words in a feed of text lines: windowed counts, trends and a gate for forbidden words."""
