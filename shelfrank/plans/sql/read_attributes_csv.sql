SELECT fields[list_position(names, 'product_uid')] AS product_uid,
       fields[list_position(names, 'value')] AS value
FROM checked_lines
WHERE feed = 'attributes' AND verdict = 'accepted'
