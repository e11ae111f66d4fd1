SELECT word, token, n, freq_rank FROM commonest_words
