SELECT doc_id, line_no, pos, token,
    list_transform(range(32), lambda i: embedding[i + 1]::DOUBLE
        + if(i % 2 = 0, sin(pos / pow(10000, i / 16)), cos(pos / pow(10000, i / 16)))) AS vector
FROM saved_tokens JOIN saved_vocab USING (token)
