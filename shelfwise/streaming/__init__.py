"""Continuous jobs over the till feeds: daily sales totals kept current and
sale posting in arrival order, both restartable from their checkpoints."""
