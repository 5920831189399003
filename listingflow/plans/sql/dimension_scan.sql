SELECT name, id, q_string FROM property_types
