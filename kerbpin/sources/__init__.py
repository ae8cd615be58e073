"""Readers and decoders for the input tables, the message topic and the address exports."""
