WITH {decoded}
SELECT msg_offset, title, content, url, published_at, category FROM decoded
WHERE payload IS NOT NULL AND list_has_all(json_keys(payload), ['title', 'content', 'url', 'published_at', 'category'])
