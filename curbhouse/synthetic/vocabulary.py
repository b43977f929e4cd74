"""Value lists for synthetic data generation. All people and businesses are fictional."""

MANAGER_ROLES = ["Manager"]
CREW_ROLES = ["Cook", "Cashier", "Prep Cook", "Server"]
ORDER_TYPES = ["Dine-In", "Pickup", "Delivery"]

FIRST_NAMES = """
    Ada Amir Anouk Bao Beatriz Caleb Chiara Dara Devi Eli Esme Farid Freya Gus Hana Idris Ines
    Jonas Juno Kai Keiko Lars Leila Malik Mina Nico Noor Odile Omar Pia Quinn Rafa Rosa Sami Sven
    Talia Teo Uma Vera Wren Ximena Yara Yusuf Zoë
""".split()

LAST_NAMES = """
    Abara Aldana Bergstrom Bui Castell Chaudhry Dunmore Duarte Eklund Farrow Fontaine Galloway
    Haddad Hollis Ibarra Ito Jansen Kaplan Kowal Lindqvist Lozano Marsh Mbeki Nakano Novak O'Dell
    Okafor Pereira Quill Rahimi Rossi Sandoval Sato Thorne Ulrich Varga Whitlock Xu Yilmaz Zeller
""".split()

INGREDIENTS = [
    "Basmati Rice",
    "Black Beans",
    "Bok Choy",
    "Brown Sugar",
    "Buckwheat Noodles",
    "Cardamom",
    "Chickpeas",
    "Coconut Milk",
    "Cucumbers",
    "Feta",
    "Flatbread",
    "Ginger",
    "Halloumi",
    "Lamb Mince",
    "Miso Paste",
    "Pistachios",
    "Raspberry Jam",
    "Red Lentils",
    "Scallions",
    "Sesame Oil",
    "Shiitake",
    "Tahini",
    "Tofu",
    "Yogurt",
]

PLACES = [
    "Harbor",
    "Midtown",
    "Old Mill",
    "Parkside",
    "Riverside",
    "Station",
    "Sunset",
    "Uptown",
]
TRUCK_NAME_SUFFIXES = ["Cart", "Hatch", "Kitchen", "Van", "Wagon"]

# Starter menus by food type, as (name, price, calories) tuples.
MENUS = {
    "Mezze": [
        ("Falafel Wrap", "7.50", 560),
        ("Halloumi Wrap", "8.25", 620),
        ("Lamb Kofta Plate", "11.50", 780),
        ("Hummus & Flatbread", "5.00", 410),
        ("Tabbouleh", "4.75", 230),
        ("Lentil Soup", "4.25", 280),
        ("Baklava", "3.25", 330),
    ],
    "Noodles": [
        ("Miso Ramen", "10.50", 690),
        ("Cold Sesame Soba", "8.75", 520),
        ("Shiitake Udon", "9.25", 570),
        ("Coconut Laksa", "10.75", 740),
        ("Scallion Pancake", "4.25", 360),
        ("Steamed Dumplings", "5.75", 340),
    ],
    "Curries": [
        ("Chana Masala", "8.25", 540),
        ("Saag Paneer", "9.25", 600),
        ("Lamb Vindaloo", "11.75", 810),
        ("Red Lentil Dal", "7.25", 470),
        ("Vegetable Biryani", "8.75", 630),
        ("Samosa Pair", "3.75", 390),
        ("Garlic Naan", "2.75", 290),
        ("Mango Lassi", "3.25", 250),
    ],
    "Fried Dough": [
        ("Cardamom Doughnut", "2.75", 290),
        ("Raspberry Jam Doughnut", "2.75", 320),
        ("Pistachio Donut", "3.25", 360),
        ("Miso Caramel Donut", "3.25", 380),
        ("Brown Butter Donut", "2.25", 270),
        ("Mini Donut Bag", "4.75", 490),
        ("Apple Fritter", "3.75", 430),
        ("Almond Twist", "2.75", 310),
        ("Hot Cocoa", "3.25", 240),
    ],
}

# Fallback starter menu for all other food types.
DEFAULT_MENU = [
    ("House Special", "9.50", 640),
    ("Half Portion", "5.50", 330),
    ("Side Salad", "3.75", 140),
    ("Iced Tea", "2.50", 90),
    ("Sparkling Water", "1.75", 0),
]
