"""The motor-racing pipeline: contracts, bronze loads, silver promotions, gold tables and reports."""
