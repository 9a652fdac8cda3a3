"""Column functions: message decoding and encoding, time parsing, stamps."""
