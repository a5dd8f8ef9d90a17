-- The bucket of every distinct stem: 32-bit Murmur3 with seed 42, as a signed number, modulo 20000.
-- Each byte after the last whole block is sign-extended and mixed in as a block of its own.
WITH encoded AS (
    SELECT stem, strlen(stem) AS n, 4294967296::HUGEINT AS m,
           [('0x' || pair)::INTEGER::HUGEINT FOR pair IN regexp_extract_all(hex(stem), '..')] AS b
    FROM (SELECT DISTINCT stem FROM token_stems)
),
blocks AS (
    SELECT stem, n, m,
           [k * 3432918353 % m FOR k IN list_concat(
               [b[i] + b[i + 1] * 256 + b[i + 2] * 65536 + b[i + 3] * 16777216
                FOR i IN range(1, n - 2, 4)],
               [if(byte < 128, byte, m + byte - 256) FOR byte IN b[n - n % 4 + 1:]])] AS ks
    FROM encoded
),
mixed AS (
    SELECT stem, m,
           xor(list_reduce(
               [(k * 32768 % m + k // 131072) * 461845907 % m FOR k IN ks],
               lambda h, k: ((xor(h, k) * 8192 % m + xor(h, k) // 524288) * 5 + 3864292196) % m,
               42::HUGEINT), n) AS h0
    FROM blocks
),
finished AS (
    SELECT stem, m, xor(h0, h0 // 65536) * 2246822507 % m AS h1,
           xor(h1, h1 // 8192) * 3266489909 % m AS h2, xor(h2, h2 // 65536) AS h
    FROM mixed
)
SELECT stem, ((if(2 * h < m, h, h - m) % 20000 + 20000) % 20000)::INTEGER AS bucket FROM finished
