-- From terms(term): MurmurHash3 x86-32 with seed 42. The zero-padded tail is the last block.
term_blocks AS (
    SELECT
        term,
        strlen(term)::UBIGINT AS size,
        hex(encode(term)) || '00000000' AS digits,
        list_transform(range(0, strlen(term) // 4 * 8 + 1, 8), lambda p:
            ('0x' || digits[p + 7:p + 8] || digits[p + 5:p + 6]
                  || digits[p + 3:p + 4] || digits[p + 1:p + 2])::UBIGINT
            * 3432918353 % 4294967296) AS scrambled,
        list_transform(scrambled, lambda k:
            ((k << 15) % 4294967296 | (k >> 17)) * 461845907 % 4294967296) AS mixed
    FROM (SELECT DISTINCT term FROM terms)
), term_states AS (
    SELECT term, xor(xor(mixed[-1], size), list_reduce(
        list_prepend(42::UBIGINT, list_resize(mixed, len(mixed) - 1)),
        lambda h, k:
            (((xor(h, k) << 13) % 4294967296 | (xor(h, k) >> 19)) * 5 + 3864292196) % 4294967296
    )) AS h0
    FROM term_blocks
), hashes AS (
    SELECT
        term,
        xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 >> 16)::BIGINT AS hash
    FROM term_states
)
