SELECT fields[list_position(names, 'product_uid')] AS product_uid,
       fields[list_position(names, 'product_description')] AS product_description
FROM checked_lines
WHERE feed = 'descriptions' AND verdict = 'accepted'
