"""Healthcare warehouse: landing → bronze → silver → gold, history, measures and tests."""
