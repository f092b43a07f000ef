"""The five investigation tools. Each looks up one key, or a DataFrame of keys in a single query plan."""
