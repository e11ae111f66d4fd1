SELECT doc_id, line_no, if(held_out, 'validation', 'train') AS side FROM lines
