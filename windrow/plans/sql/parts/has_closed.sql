end_ms <= (SELECT max(ms) - 2000 FROM ev)
