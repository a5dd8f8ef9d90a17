SELECT feed,
       fields[list_position(names, 'id')] AS id,
       fields[list_position(names, 'product_uid')] AS product_uid,
       fields[list_position(names, 'product_title')] AS product_title,
       fields[list_position(names, 'search_term')] AS search_term,
       CASE WHEN feed = 'train' THEN fields[list_position(names, 'relevance')] END AS relevance
FROM checked_lines
WHERE feed IN ('train', 'test') AND verdict = 'accepted'
