WITH {decoded}
SELECT msg_offset, title, content, url, published_at, category FROM decoded
