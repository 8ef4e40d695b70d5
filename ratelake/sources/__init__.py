"""Readers: input tables, the raw zone, landed document files, validated CSV, the quote service."""
