"""DataFrame -> DataFrame operators: cleaners, summaries, record codecs."""
