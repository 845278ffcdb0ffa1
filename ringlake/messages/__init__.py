"""Decoding and auditing of the JSON messages on the call topic and the three change data capture (CDC) topics."""
