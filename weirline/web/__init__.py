"""Option validation and request transports shared by the HTTP source and sink."""
