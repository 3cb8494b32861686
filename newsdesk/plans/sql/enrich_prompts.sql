WITH {decoded}, x AS (
  SELECT msg_offset, substring(content, 1, 3000) AS x FROM decoded WHERE coalesce(length(trim(content, {ws})) >= 50, false)),
t(task, instruction) AS (VALUES ('summary', 'Your reply is shown to readers in place of the article: say what happened, to whom, where and when, in at most three sentences, adding nothing that the text does not say. Reply unknown when too little of the text is left to tell.'), ('label', 'File the article in one of these folders: sports, pharma, technology, banking, startups, terrorism. Your whole reply is the folder''s name, or unknown when more speaks against every folder than for it.'))
SELECT msg_offset, task, [{'role': 'system', 'content': instruction}, {'role': 'user', 'content': x}] AS messages
FROM x CROSS JOIN t
